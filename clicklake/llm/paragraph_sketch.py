"""Fingerprints that tell which paragraphs two versions of a text differ in.

A fingerprint is an invertible Bloom lookup table: each paragraph's digest is added to three cells, which
hold a count, the digests combined by exclusive or, and their checksums likewise. Subtracting one
fingerprint from another leaves the paragraphs that only one of them has. Cells that hold a single one give
it away; taking it out of its other cells frees more, until all cells are empty. If some stay filled, the
two texts are compared again with larger tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklake.llm.scratch import Scratch

#: A longer paragraph counts as several, each of so many code points but for the first and last.
PARAGRAPH_CHARS = 200
#: The beginning of a paragraph counts by itself, so that short texts have more than one piece.
FIRST_CHARS = 32
#: Cells of each of a fingerprint's three parts.
PART_CELLS = 6
#: More differing paragraphs than a fingerprint has cells never come out of it.
MOST_DIFFERING = 3 * PART_CELLS
#: Paragraphs that one table of a larger comparison is made for, and cells of each of its parts in the first attempt.
TABLE_PARAGRAPHS = 6
TABLE_CELLS = 12
PEEL_ROUNDS = 10


def paragraph_digests(text: Column) -> Column:
    """Distinct 63-bit digests of a text's paragraphs. Line breaks separate them; null texts have none."""
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(rf"(?dm)^[^\n]{{1,{FIRST_CHARS}}}|[^\n]{{1,{PARAGRAPH_CHARS}}}"), F.lit(0))
    return F.array_distinct(F.transform(pieces, lambda p: F.shiftrightunsigned(F.xxhash64(p), 1)))


def _checksum(digest: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(digest), 16)


def _places(digest: Column, cells: int, attempt: int) -> list[Column]:
    """The cells of a digest, one in each part of a table. Each attempt deals digests out anew."""
    dealt = F.shiftrightunsigned(F.xxhash64(digest, F.lit(attempt)), 1) if attempt else digest
    return [(F.lit(part * cells) + F.pmod(F.shiftright(dealt, 8 + 18 * part), F.lit(cells))).cast("int") for part in range(3)]


def fingerprint(digests: Column) -> Column:
    """A table of 18 cells as text: the number of paragraphs, then each cell's count, digests and checksums."""
    empty = F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("d"), F.lit(0).cast("long").alias("c"))

    def cell(part: int, at: Column) -> Column:
        def add(a: Column, d: Column) -> Column:
            return F.struct((a["n"] + 1).alias("n"), a["d"].bitwiseXOR(d).alias("d"), a["c"].bitwiseXOR(_checksum(d)).alias("c"))

        inside = F.filter(digests, lambda d: _places(d, PART_CELLS, 0)[part] == at)
        return F.aggregate(inside, empty, add, lambda a: F.when(a["n"] == 0, "").otherwise(F.concat_ws(".", a["n"].cast("string"), F.hex(a["d"]), F.hex(a["c"]))))

    def table_part(part: int) -> Column:
        return F.transform(F.sequence(F.lit(part * PART_CELLS), F.lit((part + 1) * PART_CELLS - 1)), lambda at: cell(part, at))

    return F.concat(F.size(digests).cast("string"), F.lit(":"), F.array_join(F.concat(*map(table_part, range(3))), "-"))


def _paragraphs(fingerprint: Column) -> Column:
    return F.substring_index(fingerprint, ":", 1).cast("int")


def subtract(one: Column, two: Column) -> Column:
    """What is left in the cells of one fingerprint when another is taken away: structs of at, n, d and c."""

    def parts(x: Column) -> Column:
        return F.split(F.substring_index(x, ":", -1), "-")

    def number(cell: Column, i: int, base: int) -> Column:
        return F.coalesce(F.conv(F.get(F.split(cell, r"\."), F.lit(i)), base, 10).cast("long"), F.lit(0).cast("long"))

    def minus(x: Column, y: Column) -> Column:
        same = x == y  # also where both are empty
        left = F.struct(
            (number(x, 0, 10) - number(y, 0, 10)).cast("int").alias("n"),
            number(x, 1, 16).bitwiseXOR(number(y, 1, 16)).alias("d"), number(x, 2, 16).bitwiseXOR(number(y, 2, 16)).alias("c"),
        )
        return F.when(~same, left)

    left = F.transform(F.zip_with(parts(one), parts(two), minus), lambda x, i: F.struct(i.alias("at"), x["n"].alias("n"), x["d"].alias("d"), x["c"].alias("c")))
    return F.filter(left, lambda x: x["n"].isNotNull())


def peel(cells: Column, part_cells: int = PART_CELLS, attempt: int = 0) -> Column:
    """Take single paragraphs out of the difference of two tables, round by round.

    ``cells`` has structs of at, n (count), d (digests) and c (checksums). The result has what is left in
    the cells (nothing if all went well), and the digests that only the first and only the second text has.
    """
    none = F.array().cast("array<bigint>")
    start = F.struct(cells.alias("cells"), none.alias("first"), none.alias("second"))

    def single(state):
        pure = F.filter(state["cells"], lambda x: (F.abs(x["n"]) == 1) & (_checksum(x["d"]) == x["c"]))
        return F.array_distinct(F.transform(pure, lambda x: F.struct(x["d"].alias("d"), x["n"].alias("n"), x["c"].alias("c"), F.array(*_places(x["d"], part_cells, attempt)).alias("at"))))

    def take_out(state, found):
        def without(x):
            here = F.filter(found, lambda f: F.element_at(f["at"], (F.floor(x["at"] / part_cells) + 1).cast("int")) == x["at"])
            return F.aggregate(here, x, lambda a, f: F.struct(a["at"].alias("at"), (a["n"] - f["n"]).alias("n"), a["d"].bitwiseXOR(f["d"]).alias("d"), a["c"].bitwiseXOR(f["c"]).alias("c")))

        def of(sign):
            return F.transform(F.filter(found, lambda f: f["n"] == sign), lambda f: f["d"])

        return F.struct(
            F.filter(F.transform(state["cells"], without), lambda x: (x["n"] != 0) | (x["d"] != 0)).alias("cells"),
            F.concat(state["first"], of(1)).alias("first"),
            F.concat(state["second"], of(-1)).alias("second"),
        )

    def turn(state, _):
        # A one-element array gives the found paragraphs a name, so that they aren't worked out for every cell.
        return F.when(F.size(state["cells"]) == 0, state).otherwise(F.transform(F.array(single(state)), lambda found: take_out(state, found))[0])

    return F.aggregate(F.sequence(F.lit(1), F.lit(PEEL_ROUNDS)), start, turn)


def compare(pairs: DataFrame, scratch: Scratch) -> DataFrame:
    """(id, only_one, only_two, likeness): the differing paragraphs' digests, and shared paragraphs over all.

    ``pairs`` has id (unique), the fingerprints one_print and two_print, and the digests one and two that
    they were made of. The fingerprints alone answer for texts that differ in about a dozen paragraphs or fewer; the digests
    are only used to make larger tables for the others. Two texts without paragraphs are alike.
    """
    left = pairs.select("id", "one", "two", "one_print", "two_print", subtract(F.col("one_print"), F.col("two_print")).alias("cells"))
    # Each differing paragraph of one text only counts in one cell of each part; too many can't be told apart.
    counted = F.aggregate("cells", F.lit(0), lambda a, x: a + F.abs(x["n"]))
    peeled = left.withColumn("left", F.when(counted <= 3 * MOST_DIFFERING, peel(F.col("cells"))))
    solved = F.coalesce(F.size("left.cells") == 0, F.lit(False))
    first = peeled.select(
        "id", _paragraphs(F.col("one_print")).alias("n1"), _paragraphs(F.col("two_print")).alias("n2"), solved.alias("solved"),
        F.when(solved, F.col("left.first")).alias("only_one"), F.when(solved, F.col("left.second")).alias("only_two"),
        F.when(~solved, F.col("one")).alias("one"), F.when(~solved, F.col("two")).alias("two"),
    )
    first = scratch.keep(first, "by_fingerprint")
    columns = ["id", "n1", "n2", "only_one", "only_two"]
    differing = first.where("solved").select(*columns).unionByName(_by_larger_tables(first.where("not solved").select("id", "n1", "n2", "one", "two"), scratch))
    union = F.col("n2") + F.size("only_one")
    return differing.select("id", "only_one", "only_two", F.when(union == 0, 1.0).otherwise((F.col("n1") - F.size("only_one")) / union).alias("likeness"))


def _by_larger_tables(pairs: DataFrame, scratch: Scratch) -> DataFrame:
    """(id, n1, n2, only_one, only_two) of pairs (id, n1, n2, one, two), with as many tables as their length asks for.

    Paragraphs are dealt out to the tables by digest. What still fails is done again with more cells.
    """
    pending, done, cells, attempt = pairs, None, TABLE_CELLS, 1
    while True:
        tables = F.ceil((F.col("n1") + F.col("n2") + 1) / TABLE_PARAGRAPHS)
        sides = F.concat(F.transform("one", lambda d: F.struct(d.alias("d"), F.lit(1).alias("n"))), F.transform("two", lambda d: F.struct(d.alias("d"), F.lit(-1).alias("n"))))
        # Dealt out by pair before the cells are made: digests are a fraction of their size, and none of the
        # groupings below then needs a shuffle.
        rows = pending.repartition("id").select("id", "n1", "n2", tables.alias("tables"), F.explode(sides).alias("s"))
        rows = rows.select("id", "n1", "n2", F.pmod(F.xxhash64("s.d", F.lit(-attempt)), F.col("tables")).alias("table"), "s.d", "s.n")
        placed = rows.select("*", F.explode(F.array(*_places(F.col("d"), cells, attempt))).alias("at"))
        summed = placed.groupBy("id", "n1", "n2", "table", "at").agg(F.sum("n").cast("int").alias("n"), F.bit_xor("d").alias("d"), F.bit_xor(_checksum(F.col("d"))).alias("c"))
        filled = F.when((F.col("n") != 0) | (F.col("d") != 0), F.struct("at", "n", "d", "c"))
        peeled = summed.groupBy("id", "n1", "n2", "table").agg(F.collect_list(filled).alias("cells")).withColumn("left", peel(F.col("cells"), cells, attempt))
        result = peeled.groupBy("id", "n1", "n2").agg(
            F.flatten(F.collect_list("left.first")).alias("only_one"), F.flatten(F.collect_list("left.second")).alias("only_two"), F.sum(F.size("left.cells")).alias("unsolved")
        )
        result = scratch.keep(result, f"by_tables_{attempt}")
        solved = result.where("unsolved = 0").drop("unsolved")
        done = solved if done is None else done.unionAll(solved)
        failed = result.where("unsolved > 0").select("id")
        if failed.isEmpty():
            return done
        pending, cells, attempt = pending.join(failed, "id", "left_semi"), cells * 2, attempt + 1


def fingerprints(versions: DataFrame) -> DataFrame:
    """The fingerprints of each text and its edited version, and how alike they are to each other and
    to the next document's.

    ``versions`` has doc_id (unique), next_id, text and edited; other columns are ignored. The result
    has doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next (null
    if there is no document ``next_id``). Null texts count as empty.
    """
    scratch = Scratch(versions.sparkSession, "paragraph_sketch")
    text, edited = F.coalesce("text", F.lit("")), F.coalesce("edited", F.lit(""))
    digests = versions.select(
        "doc_id", "next_id", F.length(text).cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"),
        paragraph_digests(text).alias("own"), paragraph_digests(edited).alias("changed"),
    )
    digests = digests.select("*", fingerprint(F.col("own")).alias("fingerprint"), fingerprint(F.col("changed")).alias("edited_fingerprint"))
    digests = scratch.keep(digests, "digests")

    def pairs(rows: DataFrame, edited: bool, two: str, two_print: str) -> DataFrame:
        return rows.select(F.struct("doc_id", F.lit(edited).alias("edited")).alias("id"), F.col("own").alias("one"), F.col(two).alias("two"), F.col("fingerprint").alias("one_print"), F.col(two_print).alias("two_print"))

    following = digests.select(F.col("doc_id").alias("next_id"), F.col("own").alias("following"), F.col("fingerprint").alias("next_print"))
    compared = compare(pairs(digests, True, "changed", "edited_fingerprint").unionAll(pairs(digests.join(following, "next_id"), False, "following", "next_print")), scratch)
    by_doc = compared.groupBy(F.col("id.doc_id").alias("doc_id")).agg(
        F.max(F.when(F.col("id.edited"), F.col("likeness"))).alias("near_edited"), F.max(F.when(~F.col("id.edited"), F.col("likeness"))).alias("near_next")
    )
    return digests.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint").join(by_doc, "doc_id")
