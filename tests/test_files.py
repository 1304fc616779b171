"""Tests for delimited and CSV file I/O. The malformed lines are synthetic test data."""

import math
from datetime import datetime
from decimal import Decimal
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from starmart import sources
from starmart.scratch import new_scratch_path
from tests.awkward import SPECIAL_CHARS_TEXT
from tests.support import assert_rows_equal, make_df, jan

SPARK_EXCEPTIONS = (Py4JJavaError, PySparkException)


def read_output_lines(folder):
    return sorted(
        line for part in folder.glob("part-*") for line in part.read_text().splitlines()
    )


class TestDelimited:
    def test_export_sanitizes_values_and_overwrites_previous_export(self, tmp_path):
        sources.export_delimited(make_df("v int", 1, 2, 3), str(tmp_path))
        df = make_df(
            "n int, t string, d date, x double", (-1, ' a|\\"', jan(2), math.nan)
        )
        sources.export_delimited(df, str(tmp_path))
        assert read_output_lines(tmp_path) == ["-1| a \\ |2024-01-02|"]

    def test_export_does_not_overwrite_unrelated_files(self, tmp_path):
        notes_path = tmp_path / "drafts [old]" / "notes.txt"
        notes_path.parent.mkdir()
        notes_path.write_text("keep")
        for target in (tmp_path, notes_path.parent, notes_path):
            with pytest.raises(FileExistsError):
                sources.export_delimited(make_df("v int", 1), str(target))
        assert notes_path.read_text() == "keep"

    def test_all_types_round_trip(self, spark, tmp_path):
        dst_gap_time = datetime(2025, 3, 9, 2, 30)
        df = make_df(
            "t string, n bigint, x double, m decimal(9,2), b boolean, d date, at timestamp_ntz",
            ("\N{BOM}a", -(2**63), 1e-7, Decimal("-0.50"), True, jan(1), dst_gap_time),
            ("a|b", 0, 0.1 + 0.2, None, False, None, datetime(2024, 1, 1, 0, 0, 0, 1)),
            (None,) * 7,
        )
        sources.write_delimited(df, str(tmp_path))
        assert set(
            sources.read_delimited(spark, str(tmp_path), df.schema).collect()
        ) == set(df.collect())

    @settings(max_examples=5, deadline=None, database=None)
    @given(texts=st.lists(st.text(), min_size=20, max_size=40))
    def test_arbitrary_text_can_be_exported_and_loaded(self, spark, texts):
        df = make_df("t string", SPECIAL_CHARS_TEXT, *texts)
        folder = new_scratch_path(spark, "export")
        sources.export_delimited(df, folder)
        replacements = str.maketrans('\n\r|"`', " " * 5)
        expected = [
            (text.translate(replacements) or None,)
            for text in (SPECIAL_CHARS_TEXT, *texts)
        ]
        assert_rows_equal(sources.read_delimited(spark, folder, df.schema), expected)

    def test_line_numbers_continue_across_file_splits(self, spark, configure, tmp_path):
        configure(
            {
                "spark.sql.files.maxPartitionBytes": 100,
                "spark.sql.files.openCostInBytes": 1,
            }
        )
        files = {
            "long.txt": [f"line {n % 7}" for n in range(200)],
            "short.txt": ["", "x"],
        }
        for name, lines in files.items():
            (tmp_path / name).write_text("\n".join(lines))
        expected = [
            (name, *line) for name in files for line in enumerate(files[name], start=1)
        ]
        assert_rows_equal(sources.read_lines(spark, str(tmp_path)), expected)

    def test_parser_matches_brute_force_reference_on_all_short_lines(self):
        def parse_field(field):
            unquoted = (
                field[1:-1] if len(field) > 1 and field[0] == field[-1] == "`" else None
            )
            if unquoted is not None and "`" not in unquoted:
                return [unquoted or None]
            return [] if set(field) & set("`|") else [field or None]

        def parse_brute_force(line):
            splits = [
                (line[:i], line[i + 1 :]) for i, char in enumerate(line) if char == "|"
            ]
            valid_rows = [
                (line, a, b)
                for x, y in splits
                for a in parse_field(x)
                for b in parse_field(y)
            ]
            return valid_rows[0] if valid_rows else None

        lines = [
            "".join(chars)
            for length in range(8)
            for chars in product("a`|", repeat=length)
        ]
        schema = StructType.fromDDL("a string, b string")
        parsed_df = sources.parse_lines(make_df("line_text string", *lines), schema)
        valid_df = parsed_df.where("reason IS NULL").drop("reason")
        assert_rows_equal(valid_df, filter(None, map(parse_brute_force, lines)))

    def test_write_rejects_embedded_line_breaks(self, tmp_path):
        with pytest.raises(SPARK_EXCEPTIONS, match="t holds a line break"):
            sources.write_delimited(make_df("t string", "a\nb"), str(tmp_path))

    @pytest.mark.parametrize(
        ("line", "reason"), [("2.0|b", "n"), ("2", "shape"), ("", "shape")]
    )
    def test_bulk_load_with_malformed_line_leaves_table_unchanged(
        self, warehouse, tmp_path, line, reason
    ):
        warehouse.landing.materialize_table("t", make_df("n int, v string", (9, "old")))
        (tmp_path / "load.txt").write_text(f"1|a\n{line}\n3|c\n")
        with pytest.raises(sources.BulkLoadError, match=f"load.txt: bad {reason}"):
            sources.bulk_load(str(tmp_path), warehouse.landing, "t")
        assert_rows_equal(warehouse.landing["t"], [(9, "old")])


class TestHeadedCsv:
    def test_types_are_inferred_from_all_files_unless_overridden(
        self, warehouse, tmp_path
    ):
        (tmp_path / "a.csv").write_text("code,n,day,note\n007,1,2024-01-02,NULL\n")
        (tmp_path / "b.csv").write_text(
            'code,n,day,note\n8,2.5,," a,""b""\\\r\nc "\n,,,""\n'
        )
        sources.load_headed_csv(
            str(tmp_path), warehouse.landing, "t", {"CODE": "string"}
        )
        expected = [
            ("007", 1.0, jan(2), "NULL"),
            ("8", 2.5, None, ' a,"b"\\\r\nc '),
            (None,) * 4,
        ]
        assert_rows_equal(warehouse.landing["t"], expected)

    @pytest.mark.parametrize("multiline", [True, False])
    def test_reads_csv_with_utf8_bom_and_crlf(self, spark, tmp_path, multiline):
        (tmp_path / "a.csv").write_bytes("n,v\r\n1,é\r\n".encode("utf-8-sig"))
        df = sources.read_headed_csv(spark, str(tmp_path), multiline=multiline)
        assert df.first().asDict() == {"n": 1, "v": "é"}

    def test_rejects_mismatched_headers_and_unknown_override_columns(
        self, spark, tmp_path
    ):
        (tmp_path / "a.csv").write_text("a,b\n1,2\n")
        (tmp_path / "b.csv").write_text("b,a\n1,2\n")
        with pytest.raises(SPARK_EXCEPTIONS, match="header"):
            sources.read_headed_csv(spark, str(tmp_path)).collect()
        with pytest.raises(ValueError, match="typo"):
            sources.read_headed_csv(spark, str(tmp_path), {"typo": "int"})
