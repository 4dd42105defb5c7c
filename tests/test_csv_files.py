"""A folder of CSV files whose headers differ."""

import pytest

from strata.sources.csv_files import read_folder


def test_columns_match_by_name_and_text_stays(spark, tmp_path):
    # Records made up for the test.
    (tmp_path / "a.csv").write_bytes('﻿id,code,note\n1,007,"two\r\nlines, ""quoted"" \\ "\n2,010,\n2,010,\n'.encode())
    (tmp_path / "b.csv").write_text("code,id,price\n011,3,1.50\nid,4,NaN\ncode,id,price\n")
    df = read_folder(spark, str(tmp_path))
    assert dict(df.dtypes) == {"id": "bigint", "code": "string", "note": "string", "price": "double"}
    rows = df.selectExpr("id", "code", "note", "string(price)").collect()
    assert sorted(map(tuple, rows), key=str) == [
        (1, "007", 'two\r\nlines, "quoted" \\ ', None), (2, "010", None, None), (2, "010", None, None),
        (3, "011", None, "1.5"), (4, "id", None, "NaN"),
    ]


def test_named_text_is_never_a_number_and_a_folder_needs_a_header(spark, tmp_path):
    (tmp_path / "full").mkdir()
    (tmp_path / "none").mkdir()
    (tmp_path / "full" / "a.csv").write_text("day,n\n20241101,1\n20241102,2.5\n")
    assert read_folder(spark, str(tmp_path / "full"), text=("day",)).dtypes == [("day", "string"), ("n", "double")]
    with pytest.raises(ValueError):
        read_folder(spark, str(tmp_path / "none"))


def test_files_are_read_as_wide_as_their_header(spark, tmp_path):
    # Records made up for the test; one header name holds a line break.
    (tmp_path / "a b.csv").write_text('n,"two\nlines"\n1,x\n2,\n')
    (tmp_path / "c.csv").write_text("n\n3\n")
    df = read_folder(spark, str(tmp_path))
    assert sorted(map(tuple, df.collect())) == [(1, "x"), (2, None), (3, None)]
    assert df.columns == ["n", "two\nlines"]
    assert "c2" not in df._jdf.queryExecution().analyzed().toString()
