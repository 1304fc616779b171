from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from starmart import quality as q
from starmart.scratch import pinned
from tests.support import assert_rows_equal, make_df, jan


def failures(rule, result):
    return result.agg(q.failure_count(rule)).first().failures


class TestRows:
    def test_accepted_range_supports_optional_and_exclusive_bounds(self):
        df = make_df("v int", 0, 1, 5, 6, None)
        assert_rows_equal(q.accepted_range(df, "v", 1, 5), [(0,), (6,)])
        assert_rows_equal(
            q.accepted_range(df, "v", max_value=5, inclusive=False), [(5,), (6,)]
        )
        assert_rows_equal(
            q.accepted_range(df, "v", min_value=0, inclusive=False), [(0,)]
        )
        assert q.accepted_range(df, "v").isEmpty()

    def test_expression_is_true_prepends_column_and_passes_nulls(self):
        assert_rows_equal(
            q.expression_is_true(make_df("v int", -1, 0, None), ">= 0", column="v"),
            [(-1,)],
        )

    def test_not_empty_string_optionally_trims_spaces_only(self):
        df = make_df("id int, t string", (1, ""), (2, "  "), (3, "\t"), (4, None))
        assert_rows_equal(q.not_empty_string(df, "t"), [(1, ""), (2, "")])
        assert_rows_equal(q.not_empty_string(df, "t", trim_whitespace=False), [(1, "")])


class TestGroups:
    def test_duplicate_nulls_fail_unique_combination_but_not_unique(self):
        df = make_df("v int", 1, 1, 2, None, None)
        assert_rows_equal(q.unique(df, "v"), [(1, 2)])
        assert_rows_equal(q.unique_combination(df, ["v"]), [(1,), (None,)])

    def test_empty_value_lists(self):
        df = make_df("v string", "a", None)
        assert_rows_equal(q.accepted_values(df, "v", []), [("a", 1)])
        assert q.not_accepted_values(df, "v", []).isEmpty()

    @pytest.mark.parametrize(
        ("values", "failing"), [([], 1), ([None], 1), ([None, 0], 0)]
    )
    def test_at_least_one_requires_non_null_value(self, values, failing):
        assert q.at_least_one(make_df("v int", *values), "v").count() == failing

    @pytest.mark.parametrize(
        ("values", "failing"),
        [([], 0), ([None], 0), ([0.0, -0.0, None], 1), ([1.0, 2.0], 0)],
    )
    def test_not_constant_fails_on_exactly_one_distinct_value(self, values, failing):
        assert q.not_constant(make_df("v double", *values), "v").count() == failing

    def test_not_null_proportion_bounds_are_inclusive(self):
        df = make_df("v int", *range(9), None)
        assert q.not_null_proportion(df, "v", at_least=0.9, at_most=0.9).isEmpty()
        assert_rows_equal(
            q.not_null_proportion(df, "v", at_least=0.1, at_most=0.5), [(0.9,)]
        )
        assert q.not_null_proportion(make_df("v int"), "v", at_least=0.9).isEmpty()

    def test_recency_can_ignore_time_component(self):
        df = make_df("t timestamp_ntz", datetime(2024, 1, 1))
        now = datetime(2024, 1, 2, 9)
        stale = [(datetime(2024, 1, 1), datetime(2024, 1, 1, 9))]
        assert_rows_equal(q.recency(df, "t", "day", 1, now=now), stale)
        assert q.recency(
            df, "t", "day", 1, ignore_time_component=True, now=now
        ).isEmpty()
        assert q.recency(df, "t", "day", 1).count() == 1
        assert q.recency(df.limit(0), "t", "day", 1).isEmpty()


class TestComparisons:
    @pytest.fixture
    def sides(self):
        return make_df("k int", 1, 1, 1, 2, 3, None), make_df("k int", 1, 2, 4, None)

    def test_relationships_flags_all_non_null_keys_when_parent_is_empty(self):
        orphans = q.relationships(
            make_df("k int", 1, 1, None), "k", make_df("p int"), "p"
        )
        assert_rows_equal(orphans, [(1,), (1,)])

    def test_equal_rowcount_flags_unmatched_and_null_groups_only_when_strict(
        self, sides
    ):
        lenient = q.equal_rowcount(*sides, by="k")
        assert_rows_equal(
            lenient,
            [
                (1, 1, 3, 1, 2),
                (2, 2, 1, 1, 0),
                (3, None, 1, None, None),
                (None, 4, None, 1, None),
                (None, None, 1, None, None),
                (None, None, None, 1, None),
            ],
        )
        assert failures("equal_rowcount", lenient) == 2
        assert (
            failures("equal_rowcount", q.equal_rowcount(*sides, by="k", strict=True))
            == 4
        )

    def test_equal_rowcount_without_grouping(self, sides):
        a, b = sides
        assert_rows_equal(q.equal_rowcount(a, b), [(6, 4, 2)])
        assert failures("equal_rowcount", q.equal_rowcount(a, b.limit(0))) == 0
        assert (
            failures("equal_rowcount", q.equal_rowcount(a, b.limit(0), strict=True))
            == 6
        )

    def test_fewer_rows_than_fails_on_equal_counts(self, sides):
        a, b = sides
        assert failures("fewer_rows_than", q.fewer_rows_than(a, b, by="k")) == 3
        assert (
            failures("fewer_rows_than", q.fewer_rows_than(a, b, by="k", strict=True))
            == 5
        )
        assert_rows_equal(q.fewer_rows_than(b, a), [(4, 6, 0)])

    def test_equality_compares_distinct_rows_and_adds_count_difference_to_failures(
        self,
    ):
        a = make_df("k int, v string", (1, None), (1, None), (2, ""), (3, "x"))
        b = make_df("v string, k int", (None, 1), (None, 2))
        result = q.equality(a, b)
        assert_rows_equal(
            result,
            [("a_minus_b", 2, ""), ("a_minus_b", 3, "x"), ("b_minus_a", 2, None)],
        )
        assert failures("equality", result) == 3 + 1
        assert_rows_equal(q.equality(a, b, ["k"]), [("a_minus_b", 3)])
        assert failures("equality", q.equality(a, a)) == 0


@pytest.mark.usefixtures("many_slices")
class TestSequences:
    def test_sequential_values_supports_custom_interval(self):
        df = make_df("v int", 2, 4, 4, 8, None)
        assert_rows_equal(q.sequential_values(df, "v", interval=2), [(4, 4), (8, 4)])

    def test_sequential_values_supports_datepart(self):
        hours = [datetime(2025, 3, 9, hour) for hour in (1, 2, 3, 5)]
        gaps = q.sequential_values(
            make_df("t timestamp_ntz", *hours), "t", datepart="hour"
        )
        assert gaps.columns == ["t", "previous_t"]
        assert_rows_equal(gaps, [(hours[3], hours[2])])
        assert q.sequential_values(
            make_df("d date", jan(1), jan(8)), "d", datepart="week"
        ).isEmpty()

    @pytest.mark.parametrize(
        ("gaps", "failing"),
        [("allowed", [5]), ("not_allowed", [2, 5]), ("required", [0, 5])],
    )
    def test_gap_rules(self, gaps, failing):
        ranges = make_df("a int, b int", (0, 2), (2, 4), (5, 8), (7, 9))
        result = q.mutually_exclusive_ranges(ranges, "a", "b", gaps=gaps)
        assert sorted(row.lower_bound for row in result.collect()) == failing

    def test_zero_length_and_duplicate_final_ranges(self):
        ranges = make_df("a int, b int", (1, 1), (2, 3), (2, 3))
        overlap = (2, 3, 2, False, True, False)
        zero_length = (1, 1, 2, False, False, True)
        assert_rows_equal(
            q.mutually_exclusive_ranges(ranges, "a", "b"), [zero_length, overlap]
        )
        lenient = q.mutually_exclusive_ranges(
            ranges, "a", "b", zero_length_range_allowed=True
        )
        assert_rows_equal(lenient, [overlap])

    def test_rejects_unknown_gap_rule(self):
        with pytest.raises(ValueError, match="sometimes"):
            q.mutually_exclusive_ranges(
                make_df("a int, b int"), "a", "b", gaps="sometimes"
            )


class TestSuites:
    @pytest.fixture
    def run(self, spark):
        tables = {
            "t": make_df("k int, v string", (1, None), (1, None), (2, "x")),
            "p": make_df("k int", 2),
        }

        def run_checks(*checks):
            report = q.check_report(spark, tables, checks).collect()
            return {row.check_name: (row.failures, row.status) for row in report}

        return run_checks

    def test_filters_severities_and_thresholds(self, run):
        def make_check(name, **settings):
            return q.Check(name, "t", "not_null", {"column": "v"}, **settings)

        assert run(
            make_check("plain"),
            make_check("filtered", where="k = 2"),
            make_check("mild", severity="warn"),
            make_check("tolerated", error_if="> 2"),
            make_check("ignored", error_if="> 2", warn_if="> 2"),
            make_check("inverted", where="k = 2", error_if="< 1"),
        ) == {
            "plain": (2, "fail"),
            "filtered": (0, "pass"),
            "mild": (2, "warn"),
            "tolerated": (2, "warn"),
            "ignored": (2, "pass"),
            "inverted": (0, "fail"),
        }

    def test_check_errors_do_not_abort_suite(self, run):
        assert run(
            q.Check("no table", "missing", "not_null", {"column": "v"}),
            q.Check("no column", "t", "unique", {"column": "missing"}),
            q.Check("sound", "t", "unique", {"column": "k"}),
            q.Check(
                "bad cast", "t", "expression_is_true", {"expression": "int(v) > 0"}
            ),
        ) == {
            "no table": (None, "error"),
            "no column": (None, "error"),
            "sound": (1, "fail"),
            "bad cast": (None, "error"),
        }

    def test_storage_failure_is_raised_instead_of_reported_as_check_error(self, spark):
        with pinned(make_df("v int", 1), "rows") as temp_df:
            tables = {"t": temp_df}
        with pytest.raises((Py4JJavaError, PySparkException), match="FAILED_READ_FILE"):
            q.check_report(
                spark, tables, [q.Check("sound", "t", "unique", {"column": "v"})]
            )

    def test_read_checks_parses_toml_suite(self, run):
        checks = q.read_checks("""
            [[check]]
            name = "a"
            table = "t"
            rule = "relationships"
            column = "k"
            to = "p"
            field = "k"

            [[check]]
            name = "b"
            table = "t"
            where = "k > 1"
            rule = "equal_rowcount"
            compare = "p"
            """)
        assert run(*checks) == {"a": (2, "fail"), "b": (0, "pass")}

    def test_rejects_unknown_rules_and_severities(self):
        with pytest.raises(ValueError, match="unknown rule"):
            q.Check("c", "t", "looks_fine")
        with pytest.raises(ValueError, match="severity"):
            q.Check("c", "t", "unique", severity="fatal")
