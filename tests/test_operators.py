import math
from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from starmart import operators as op
from tests.support import assert_rows_equal, make_df, jan


class TestProjection:
    def test_project_maps_one_source_to_two_columns(self):
        result = op.project(make_df("a int, b int", (1, 2)), ["key", "b"], {"key": "b"})
        assert result.first().asDict() == {"key": 2, "b": 2}

    def test_select_except_ignores_case_and_unknown_columns(self):
        df = make_df("`a.b` int, c int", (1, 2))
        assert op.select_except(df, ["C", "z"], "x_", "_y").first().asDict() == {
            "x_a.b_y": 1
        }
        assert op.select_except(df, ["A.B", "c"]).columns == []


class TestCleaning:
    def test_require_keys_drops_only_null_keys(self):
        df = make_df("a double, b string", (math.nan, ""), (None, "x"), (1.0, None))
        assert op.require_keys(df, ["a", "b"]).count() == 1

    def test_sanitize_strings_replaces_each_unsafe_character_with_space(self):
        df = make_df("t string, n int", (' a\r\n|"`\\\tb ', None), (None, 1))
        assert_rows_equal(op.sanitize_strings(df), [(" a     \\\tb ", None), ("", 1)])

    def test_empty_to_null_converts_only_empty_strings(self):
        df = make_df("`a.x` string, b string, n int", ("", "", 0), (" ", "NULL", None))
        assert_rows_equal(op.empty_to_null(df), [(None, None, 0), (" ", "NULL", None)])
        assert_rows_equal(
            op.empty_to_null(df, ["B", "n"]), [("", None, 0), (" ", "NULL", None)]
        )
        with pytest.raises(ValueError, match="typo"):
            op.empty_to_null(df, ["typo"])

    def test_cast_nullable_int_casts_float_keys_to_bigint(self):
        df = make_df(
            "k double, n bigint", (7.0, 2**63 - 1), (math.nan, None), (None, 1)
        )
        result = op.cast_nullable_int(df, ["k", "n"])
        assert result.dtypes == [("k", "bigint"), ("n", "bigint")]
        assert_rows_equal(result, [(7, 2**63 - 1), (None, None), (None, 1)])

    @pytest.mark.parametrize("key", [7.5, 2.0**63, -math.inf])
    def test_cast_nullable_int_rejects_fractional_or_out_of_range_values(self, key):
        with pytest.raises(SparkRuntimeException, match="k is not a 64-bit integer"):
            op.cast_nullable_int(make_df("k double", key), "k").collect()


class TestJoins:
    def test_join_header_lines_drops_unmatched_rows(self):
        headers = make_df("k int, h string", (1, "a"), (1, "b"), (2, "c"), (None, "d"))
        lines = make_df("k int, n int", (1, 10), (3, 30), (None, 0))
        assert_rows_equal(
            op.join_header_lines(headers, lines, "k"), [(1, 10, "a"), (1, 10, "b")]
        )

    def test_lookup_keeps_unmatched_rows_fans_out_duplicates_and_never_matches_null(
        self,
    ):
        df = make_df("k int", 1, 2, None)
        dimension = make_df("k int, v string", (1, "a"), (1, "b"), (None, "c"))
        matched = [(1, "a"), (1, "b")]
        assert_rows_equal(
            op.lookup(df, dimension, "k", "v"), [*matched, (2, None), (None, None)]
        )
        assert_rows_equal(op.lookup(df, dimension, "k", "v", required=True), matched)

    def test_lookup_supports_self_join(self):
        employees = make_df("id int, boss int", (1, None), (2, 1), (3, 2))
        result = op.lookup(employees, employees, ("boss", "id"), {"boss": "boss"})
        assert_rows_equal(result, [(1, None), (2, None), (3, 1)])

    def test_lookup_chain_matches_sequential_lookups(self):
        orders = make_df("c int", 1, 2, 3, 4, None)
        customers = make_df("c int, e int", (1, 10), (1, 11), (2, 99), (3, None))
        employees = make_df(
            "e int, o string", (10, "x"), (10, "y"), (11, None), (None, "z")
        )
        chained = op.lookup_chain(
            orders, [op.Step(customers, "c", "e"), op.Step(employees, "e", "o")]
        )
        assert_rows_equal(
            chained,
            op.lookup(op.lookup(orders, customers, "c", "e"), employees, "e", "o"),
        )

    def test_lookup_date_keys_supports_role_playing_dimension(self):
        dim_date = make_df("date_key int, full_date date", (1, jan(1)), (2, jan(2)))
        df = make_df(
            "a date, b timestamp_ntz",
            (jan(1), datetime(2024, 1, 2, 23)),
            (jan(3), None),
        )
        result = op.lookup_date_keys(df, dim_date, {"a_key": "a", "b_key": "b"})
        assert_rows_equal(result.select("a_key", "b_key"), [(1, 2), (None, None)])

    @pytest.mark.parametrize(
        "wanted",
        [[], [None], [3, 3], [1, 4, None, 9], [-(2**63), 2, 2**63 - 1], [2**63 - 2]],
    )
    def test_key_range_pruning_keeps_all_matching_rows(self, wanted):
        keys = [None, -(2**63), 1, 2, 3, 3, 4, 2**63 - 2, 2**63 - 1]
        result = op.rows_with_keys(
            make_df("k bigint", *keys), make_df("k bigint", *wanted), "k"
        )
        assert_rows_equal(
            result, [(key,) for key in keys if key is not None and key in wanted]
        )

    def test_one_row_per_key_drops_null_keys(self):
        df = make_df("k string, v int", ("a", 1), ("a", 2), (None, 3))
        assert_rows_equal(op.one_row_per_key(df, "k"), [("a",)])
        assert_rows_equal(op.one_row_per_key(df, "k", F.sum("v")), [("a", 3)])


class TestReshaping:
    @pytest.fixture
    def shirts(self):
        rows = ("S", "red", 2), ("S", "red", 2), ("S", "Sky's Blue", 5), (None, None, 1)
        return make_df("size string, colour string, n int", *rows)

    def test_group_by_first_groups_by_leading_columns(self, shirts):
        assert_rows_equal(
            op.group_by_first(shirts, 1, F.sum("n")), [("S", 9), (None, 1)]
        )
        assert op.group_by_first(shirts, 2).count() == 3
        with pytest.raises(ValueError):
            op.group_by_first(shirts, 4)

    def test_pivot_counts_by_default_and_fills_with_zero(self, shirts):
        pivoted = op.pivot(
            shirts, "size", "colour", ["red", "Sky's Blue"], slugify_names=True
        )
        assert pivoted.columns == ["size", "red", "skys_blue"]
        assert_rows_equal(pivoted, [("S", 2, 1), (None, 0, 0)])

    def test_pivot_supports_custom_aggregates_and_comparison_operators(self, shirts):
        options = {
            "agg": "count",
            "then_value": "colour",
            "else_value": None,
            "distinct": True,
        }
        pivoted = op.pivot(
            shirts, [], "n", [2, 5], cmp=">=", prefix="from ", suffix=".", **options
        )
        assert pivoted.first().asDict() == {"from 2.": 2, "from 5.": 1}

    def test_pivot_rejects_duplicate_column_names_and_unknown_operators(self, shirts):
        with pytest.raises(ValueError, match="same column name"):
            op.pivot(shirts, "size", "colour", ["a b", "a-b"], slugify_names=True)
        with pytest.raises(ValueError, match="cmp"):
            op.pivot(shirts, "size", "colour", ["red"], cmp="~")

    def test_unpivot_keeps_nulls_and_casts_booleans_to_strings(self):
        df = make_df(
            "id int, note string, `is.new` boolean, day date", (1, "x", True, None)
        )
        unpivoted = op.unpivot(
            df, keep=["ID"], remove=["NOTE"], field_name="f", value_name="v"
        )
        assert unpivoted.columns == ["id", "f", "v"]
        assert_rows_equal(unpivoted, [(1, "is.new", "true"), (1, "day", None)])

    def test_unpivot_without_value_columns_returns_no_rows(self):
        unpivoted = op.unpivot(make_df("id int", 1), keep=["id"], cast_to="bigint")
        assert unpivoted.dtypes == [
            ("id", "int"),
            ("field_name", "string"),
            ("value", "bigint"),
        ]
        assert unpivoted.isEmpty()


class TestUnions:
    @pytest.fixture
    def tables(self):
        return {
            "old": make_df("id int, code string", (1, "007"), (2, "x")),
            "new": make_df("extra date, CODE int, id int", (jan(1), 7, 3)),
        }

    def test_columns_keep_first_seen_case_position_and_type(self, tables):
        unioned = op.union_tables(tables, where="id != 2")
        assert unioned.columns == ["source_relation", "id", "code", "extra"]
        assert_rows_equal(unioned, [("old", 1, "007", None), ("new", 3, "7", jan(1))])

    def test_filter_can_reference_excluded_column(self, tables):
        options = {
            "column_types": {"Extra": "string"},
            "source_column": None,
            "where": "id > 1",
        }
        unioned = op.union_tables(tables, include=["EXTRA"], **options)
        assert_rows_equal(unioned, [(None,), ("2024-01-01",)])

    @pytest.mark.parametrize(
        "options",
        [
            {"include": ["id"], "exclude": ["code"]},
            {"include": ["nothing"]},
            {"exclude": ["id", "code", "extra"]},
        ],
    )
    def test_rejects_conflicting_or_empty_column_selection(self, tables, options):
        with pytest.raises(ValueError):
            op.union_tables(tables, **options)


class TestSeries:
    def test_generate_series_starts_at_one(self, spark):
        assert_rows_equal(op.generate_series(spark, 3), [(1,), (2,), (3,)])
        with pytest.raises(ValueError):
            op.generate_series(spark, 0)

    def test_date_spine_excludes_end_unless_requested(self, spark):
        days = op.date_spine(spark, "day", jan(1), "DATE '2024-01-03'")
        assert_rows_equal(days, [(jan(1),), (jan(2),)])
        assert_rows_equal(
            op.date_spine(spark, "day", jan(1), jan(1), include_end=True), [(jan(1),)]
        )

    def test_monthly_date_spine_offsets_from_start_without_drift(self, spark):
        months = op.date_spine(spark, "month", jan(31), date(2024, 4, 1))
        assert months.dtypes == [("date_month", "date")]
        assert_rows_equal(
            months, [(jan(31),), (date(2024, 2, 29),), (date(2024, 3, 31),)]
        )

    def test_hourly_date_spine_ignores_daylight_saving(self, spark):
        hours = op.date_spine(
            spark, "hour", datetime(2025, 3, 9, 1, 30), datetime(2025, 3, 9, 4)
        )
        assert_rows_equal(
            hours, [(datetime(2025, 3, 9, hour, 30),) for hour in (1, 2, 3)]
        )

    @pytest.mark.parametrize(
        "bounds", [(jan(1), jan(1)), (jan(2), jan(1)), (None, None)]
    )
    def test_date_spine_rejects_empty_range(self, spark, bounds):
        with pytest.raises(ValueError, match="is empty"):
            op.date_spine(spark, "day", *bounds)


class TestValues:
    @pytest.mark.parametrize(
        ("cells", "expected"), [([3, 1], 1), ([None], None), ([], 9)]
    )
    def test_single_value_uses_default_for_empty_input_but_not_null(
        self, spark, cells, expected
    ):
        value = op.single_value(make_df("v int", *cells).orderBy("v"), default=9)
        assert spark.range(1).select(value).first()[0] == expected

    @pytest.mark.parametrize("max_records", [None, 3])
    def test_column_values_ranks_by_frequency_then_value(self, spark, max_records):
        df = make_df("v string", "b", "b", None, None, "a", "B")
        expected = [(1, "b", 2), (2, None, 2), (3, "B", 1), (4, "a", 1)]
        result = op.column_values(spark, df, "v", max_records=max_records)
        assert_rows_equal(result, expected[:max_records])

    def test_column_values_ranks_by_custom_aggregate(self, spark):
        make_df(
            "v string, n int", ("a", 5), ("a", 2), ("b", 3)
        ).createOrReplaceTempView("scores")
        ranked = op.column_values(
            spark, "scores", "v", order_by="max(n)", descending=False
        )
        assert_rows_equal(ranked, [(1, "b", 1), (2, "a", 2)])

    def test_column_values_uses_defaults_for_empty_or_missing_table(self, spark):
        defaults = [(1, "x", 0), (2, "y", 0)]
        df = make_df("v string", "a")
        assert_rows_equal(
            op.column_values(spark, df, "v", default=["x", "y"], where=False), defaults
        )
        assert_rows_equal(
            op.column_values(spark, "no_such_table", "v", default=["x", "y"]), defaults
        )
        assert op.column_values(spark, "no_such_table", "v", default=[]).isEmpty()
        with pytest.raises(LookupError, match="no_such_table"):
            op.column_values(spark, "no_such_table", "v")


def test_select_except_selects_join_side_by_alias():
    employees = make_df("id int, boss int, name string", (1, 2, "Ann"), (2, None, "Bo"))
    joined = employees.alias("a").join(
        employees.alias("b"), F.col("a.boss") == F.col("b.id")
    )
    managers = op.select_except(joined, ["BOSS"], prefix="boss_", relation_alias="b")
    assert managers.first().asDict() == {"boss_id": 2, "boss_name": "Bo"}
