"""The nightly run against counts made row by row, and text files against the rows they hold."""

import datetime as dt

from wayfarer.plans import text_jobs
from wayfarer.sources.tables import load_delimited, write_table_text
from wayfarer.sources.text import read_text_folder


def test_table_text_loses_nothing(spark, tmp_path):
    at = dt.datetime(2026, 3, 1, 10, 0, 0, 123456)
    rows = [("", None, at), (None, 1, None), ("a\tb\nc\r\n\\t\\\\n", -2, at), ("\\N", 3, at), (" 007 ", 4, at), ("\\\\N\\", 5, at), (" é", 6, at)]
    schema = "t string, n int, at timestamp"
    write_table_text(spark.createDataFrame(rows, schema), str(tmp_path / "text"))
    for _ in range(2):
        got = load_delimited(spark, str(tmp_path / "text"), schema, "odd_text", location=str(tmp_path / "table"))
        assert sorted(map(tuple, got.collect()), key=str) == sorted(rows, key=str)


def test_text_folders_name_the_file_of_each_line(spark, tmp_path):
    texts = {"a.txt": "one\r\ntwo\rthree\n\n last ", "sub/deeper/b+c d%20é.txt": "x\x0by z\n", "empty.txt": ""}
    for name, text in texts.items():
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    want = [("a.txt", v) for v in ("one", "two", "three", "", " last ")] + [("sub/deeper/b+c d%20é.txt", "x\x0by z")]
    for folder in (str(tmp_path / "in"), f"file://{tmp_path}/in/"):
        assert sorted(map(tuple, read_text_folder(spark, folder).collect())) == sorted(want)


def test_bulk_load_keeps_other_cells_and_the_version_limit(spark, tmp_path):
    at = lambda ms: dt.datetime(2026, 3, 1) + dt.timedelta(milliseconds=ms)
    base = int(dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)
    log = [(1, "1", "info", "name", base + 1, "put", "old"), (2, "1", "info", "name", base, "put", "older"), (3, "9", "other", "x", 5, "put", None)]
    lines = [("fruit/a", 1, at(1), "1\tapple\tred"), ("fruit/a", 2, at(1), "1\tpear\t"), ("fruit/a", 2, at(1), "1\tpear\t"),
             ("fruit/b", 1, at(2), "1\tfig\tblue"), ("fruit/b", 2, at(3), "1\tshort"), ("words/a", 1, at(9), "2\tno\tfruit")]
    spark.createDataFrame(log, "mutation_id long, row_key string, family string, qualifier string, ts long, op string, value string").write.parquet(str(tmp_path / "cell_log.parquet"))
    spark.createDataFrame(lines, "file string, line_no long, received timestamp, value string").write.parquet(str(tmp_path / "landing_lines.parquet"))
    want = [("1", "info", "color", base + 1, 2, ""), ("1", "info", "color", base + 2, 1, "blue"), ("1", "info", "name", base + 1, 2, "pear"),
            ("1", "info", "name", base + 2, 1, "fig"), ("9", "other", "x", 5, 1, None)]
    for _ in range(2):
        got = text_jobs.cell_bulk_load(spark, str(tmp_path), store=str(tmp_path / "store"), max_versions=2)
        assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
