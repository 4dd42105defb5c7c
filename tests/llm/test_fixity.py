"""Fixity audits against a plain comparison of all records, which are made up for the test."""

import random
from collections import Counter

from strata.llm import warc_fixity

SCHEMA = "file string, offset long, length long, record binary, node int"


def test_audit_equals_plain_comparison(spark):
    rng = random.Random(6)
    ours = []
    for name in ("a.warc", "b.warc", None):
        offset = 0
        for _ in range(120):
            size = rng.choice([10, 3_000, 40_000])
            ours.append((name, offset, size, bytes([rng.randrange(256)]) * size, 0))
            offset += size
    ours += [ours[3], ("a.warc", None, None, None, 0), ("c.warc", 0, 200_000, b"x" * 200_000, 0)]
    theirs = [r for i, r in enumerate(ours) if i % 40 != 7]
    theirs = [(*r[:3], b"?" + r[3][1:], 0) if i % 50 == 9 else r for i, r in enumerate(theirs)] + [("d.warc", 5, 1, b"n", 0)]
    found = warc_fixity.audit(spark.createDataFrame(ours, SCHEMA), spark.createDataFrame(theirs, SCHEMA)).collect()

    place = lambda r: (r[0] or "", -1 if r[1] is None else r[1], -1 if r[2] is None else r[2])
    mine, other = ({}, {})
    for side, rows in ((mine, ours), (other, theirs)):
        for r in rows:
            side.setdefault(place(r), []).append(r[3])
    expected = Counter()
    for p in mine.keys() | other.keys():
        left, right = Counter(mine.get(p, [])), Counter(other.get(p, []))
        missing, added = sum((left - right).values()), sum((right - left).values())
        expected.update({(p, "corrupt"): min(missing, added), (p, "missing"): missing - min(missing, added), (p, "added"): added - min(missing, added)})
    assert Counter((place(r), r["fault"]) for r in found) == +expected
    empty = spark.createDataFrame([], SCHEMA)
    assert warc_fixity.audit(empty, empty).count() == 0
