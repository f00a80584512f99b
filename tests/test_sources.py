import gzip
import os

import pytest
from shelfscope.sources.tables import fresh_output_path, remove_own_output

# Made-up source lines for the tests: good records, a truncated one, a blank
# one, a byte-order mark, an array, a bare value and a record whose price is
# the string "None".
GOOD = ['{"parent_asin": "Q0A", "price": 1.5, "details": {"k": "v", "n": 2}, "extra": 1}',
        ' {"parent_asin": "Q0B", "price": "None", "features": ["a", "b"]} ',
        '{"parent_asin": "Q0C", "title": "café"}']
BAD = ['{"parent_asin": "Q0D", "pri', '﻿{"parent_asin": "Q0E"}', '[1, 2]', '5', "{'a': 1}"]
BLANK = ["", "   "]


def _lines(spark):
    rows = [("meta/Cat/part.jsonl", i + 1, line) for i, line in enumerate(GOOD + BAD + BLANK)]
    return spark.createDataFrame(rows, "file string, line_no bigint, line string")


def _write(root, rel, lines, compress=False):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    opener = gzip.open if compress else open
    with opener(path + (".gz" if compress else ""), "wt", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def _rows(df):
    return sorted((tuple(sorted(r.asDict().items(), key=str)) for r in df.collect()), key=str)


def test_only_own_intermediate_folders_are_removed(spark, tmp_path):
    with pytest.raises(ValueError):
        remove_own_output(spark, str(tmp_path))
    assert tmp_path.exists()
