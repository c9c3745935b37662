"""Event-time parsing against a plain-Python reading of the same rule, on many generated strings."""

import datetime as dt
import random
import re

from clicklake.functions import parse_event_time, utc_date, utc_hour

RULE = re.compile(r"(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?")


def python_reading(text):
    """UTC time of an accepted event-time text, or None."""
    if text is None:
        return None
    m = RULE.fullmatch(text)
    if not m or not text.isascii():
        return None
    date, hm, secs, zone = m.groups()
    try:
        y, mo, d = (int(x) for x in date.split("-"))
        h, mi = (int(x) for x in (hm or "00:00").split(":"))
        s, frac = 0, 0
        if secs:
            whole, _, f = secs[1:].partition(".")
            s = int(whole)
            frac = int((f + "000000")[:6]) if f else 0
        value = dt.datetime(y, mo, d, h, mi, s, frac)
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        oh, om = int(zone[1:3]), int(zone[4:6])
        if oh > 18 or om > 59:
            return None
        value -= sign * dt.timedelta(hours=oh, minutes=om)
    return value


def generated(n, seed=7):
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        y = rnd.choice(["2025", "2024", "1999", "1970", "2099", "20x5"])
        mo = rnd.choice(["01", "02", "09", "12", "01", "02", "09", "12", "13", "00", "9"])
        d = rnd.choice(["01", "28", "29", "30", "31", "01", "15", "28", "29", "30", "31", "32", "1"])
        text = f"{y}-{mo}-{d}"
        if rnd.random() < 0.8:
            text += rnd.choice(["T", "T", " ", "t", "_"]) + rnd.choice(["00", "09", "23", "24", "7"]) + ":" + rnd.choice(["00", "59", "00", "59", "60", "5"])
            if rnd.random() < 0.7:
                text += ":" + rnd.choice(["00", "30", "59", "60"])
                if rnd.random() < 0.6:
                    text += "." + "".join(rnd.choice("0123456789") for _ in range(rnd.randint(1, 9)))
        if rnd.random() < 0.7:
            text += rnd.choice(["Z", "Z", "+02:00", "-05:00", "+14:00", "-00:30", "+2:00", "+0200", "z", " Z"])
        if rnd.random() < 0.05:
            text = rnd.choice([" ", ""]) + text + rnd.choice([" ", "x", ""])
        out.append(text)
    return out


def test_generated_event_times_match_the_rule(spark):
    texts = generated(5000)
    df = spark.createDataFrame([(t,) for t in texts], "s string").select(
        "s", parse_event_time("s").alias("ts")
    )
    got = {r["s"]: r["ts"] for r in df.collect()}
    mismatches = [(t, got[t], python_reading(t)) for t in texts if got[t] != python_reading(t)]
    assert not mismatches, mismatches[:10]
    assert sum(v is not None for v in got.values()) > 300  # the sample holds plenty of valid times


def test_date_and_hour_of_generated_times(spark):
    texts = [t for t in generated(500, seed=11) if python_reading(t) is not None]
    df = spark.createDataFrame([(t,) for t in texts], "s string").select(
        "s", utc_date(parse_event_time("s")).alias("d"), utc_hour(parse_event_time("s")).alias("h")
    )
    for r in df.collect():
        expected = python_reading(r["s"])
        assert (r["d"], r["h"]) == (expected.date(), expected.hour)
