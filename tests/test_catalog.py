from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from starmart import operators, sources
from starmart.files import Location
from starmart.parallel import parallel_map
from starmart.scratch import pin, pinned, releasing_pins, scratch_folder, shared_folder
from starmart.sources import Schema
from tests.support import assert_rows_equal, with_failing_task, make_df


@pytest.fixture
def schema(warehouse):
    return warehouse.landing


class TestSchema:
    def test_materialize_replaces_rows_and_table_definition(self, schema):
        schema.materialize_table("t", make_df("a int, p int", (1, 1)), partition_by="p")
        schema.materialize_table("t", make_df("b string", "x"))
        assert schema["t"].first().asDict() == {"b": "x"}

    def test_table_creation_does_not_overwrite_unrelated_files(self, spark, tmp_path):
        notes_path = tmp_path / "t" / "notes.txt"
        notes_path.parent.mkdir()
        notes_path.write_text("keep")
        schema = Schema(spark, "occupied", str(tmp_path))
        with pytest.raises(FileExistsError):
            schema.materialize_table("t", make_df("a int", 1))
        with pytest.raises(FileExistsError):
            schema.create_table("t", "a int")
        with pytest.raises(ValueError, match="not a table name"):
            schema.materialize_table("", make_df("a int", 1))
        assert notes_path.read_text() == "keep"

    def test_existing_schema_rejects_different_location(self, spark, schema, tmp_path):
        with pytest.raises(ValueError, match="lies in"):
            Schema(spark, schema.name, str(tmp_path))

    def test_view_reflects_reloaded_table(self, schema):
        schema.materialize_table("t", make_df("a int", 1))
        schema.materialize_view(
            "v", f"SELECT max(a) AS top FROM {schema.qualified('t')}"
        )
        schema.truncate_load("t", make_df("a int", 5, 7))
        assert_rows_equal(schema["v"], [(7,)])

    @pytest.mark.parametrize("mode", ["static", "dynamic"])
    def test_truncate_load_keeps_definition_and_replaces_all_rows(
        self, schema, configure, mode
    ):
        configure({"spark.sql.sources.partitionOverwriteMode": mode})
        schema.create_table("t", "a bigint, note string, p int", partition_by="p")
        schema.truncate_load("t", make_df("p int, note string", (1, "old")))
        schema.truncate_load("t", make_df("P int, a int", (2, 7)))
        assert schema["t"].dtypes == [("a", "bigint"), ("note", "string"), ("p", "int")]
        assert_rows_equal(schema["t"], [(7, None, 2)])
        schema.truncate_load("t", make_df("a int"))
        assert schema["t"].isEmpty()

    def test_truncate_load_rejects_missing_table_and_extra_columns(self, schema):
        with pytest.raises(KeyError):
            schema.truncate_load("t", make_df("a int", 1))
        schema.materialize_table("t", make_df("a int", 1))
        with pytest.raises(ValueError, match="extra"):
            schema.truncate_load("t", make_df("a int, extra int", (2, 2)))
        assert_rows_equal(schema["t"], [(1,)])

    def test_table_missing_from_catalog_is_reregistered(self, spark, tmp_path):
        location = str(tmp_path / "it's a folder")
        df = make_df("a string, p int", ("x", 1), ("y", 2))
        Schema(spark, "forgetful", location).materialize_table(
            "t", df, partition_by="p"
        )
        spark.sql("DROP TABLE forgetful.t")
        assert_rows_equal(Schema(spark, "forgetful", location)["t"], df)
        assert Schema(spark, "forgetful").partitions("t") == [1, 2]

    @pytest.mark.parametrize(
        "replace", [Schema.materialize_table, Schema.truncate_load]
    )
    def test_failed_write_preserves_table_for_existing_and_new_catalogs(
        self, spark, schema, replace
    ):
        schema.materialize_table("t", make_df("a int", 0))
        schema.materialize_table("t", make_df("a int", 1))
        for _ in range(2):
            with pytest.raises((Py4JJavaError, PySparkException), match="broken task"):
                replace(schema, "t", with_failing_task(make_df("a int", 2)))
            assert_rows_equal(spark.table(schema.qualified("t")), [(1,)])
            spark.sql(f"DROP TABLE {schema.qualified('t')}")
            assert_rows_equal(schema["t"], [(1,)])
        replace(schema, "t", schema["t"].selectExpr("a + 2 AS a"))
        assert_rows_equal(schema["t"], [(3,)])

    def test_new_catalog_reloads_table_after_failed_initial_load(self, spark, schema):
        schema.create_table(
            "t", "own decimal(5, 2), a bigint, p string", partition_by="p"
        )
        df = make_df("a int, p string", (1, "007"))
        with pytest.raises((Py4JJavaError, PySparkException), match="broken task"):
            schema.truncate_load("t", with_failing_task(df))
        spark.sql(f"DROP TABLE {schema.qualified('t')}")
        schema.truncate_load("t", df)
        assert schema["t"].dtypes == [
            ("own", "decimal(5,2)"),
            ("a", "bigint"),
            ("p", "string"),
        ]
        assert_rows_equal(schema["t"], [(None, 1, "007")])

    def test_stale_catalog_does_not_expose_uncommitted_write(self, schema, monkeypatch):
        schema.materialize_table("t", make_df("a int", 1))
        with monkeypatch.context() as patch:
            patch.setattr(Schema, "_register", lambda *args: None)
            schema.materialize_table("t", make_df("a int", 2))
        with pytest.raises((Py4JJavaError, PySparkException), match="broken task"):
            schema.materialize_table("t", with_failing_task(make_df("a int", 3)))
        assert_rows_equal(schema["t"], [(2,)])

    def test_table_created_outside_library_is_not_replaced(self, spark, schema):
        spark.sql(f"CREATE TABLE {schema.qualified('t')} (a int) USING parquet")
        with pytest.raises(KeyError, match="not a table that this library has stored"):
            schema.materialize_table("t", make_df("a int", 1))


class TestShards:
    @pytest.fixture
    def shards(self, warehouse):
        warehouse.landing.materialize_table("day_1", make_df("a int", 1))
        warehouse.landing.materialize_table("day_2", make_df("b int, a int", (0, 2)))
        warehouse.landing.materialize_table("dayx3", make_df("a int", 3))
        warehouse.live.materialize_table("day_4", make_df("a int", 4))
        make_df("a int", 5).createOrReplaceTempView("day_5")
        return warehouse.name

    def test_union_by_pattern_matches_wildcards_across_schemas(self, spark, shards):
        actual_df = sources.union_by_pattern(
            spark, f"{shards.upper()}_l%", "DAY__", exclude="%2"
        )
        expected = {"landing.day_1": 1, "landing.dayx3": 3, "live.day_4": 4}
        assert_rows_equal(
            actual_df, [(f"{shards}_{table}", a) for table, a in expected.items()]
        )

    def test_union_by_prefix_matches_literally(self, spark, shards):
        actual_df = sources.union_by_prefix(spark, f"{shards}_landing", "DAY_")
        assert_rows_equal(actual_df, [("day_1", 1, None), ("day_2", 2, 0)])

    def test_union_by_pattern_raises_when_no_tables_match(self, spark):
        with pytest.raises(LookupError):
            sources.union_by_pattern(spark, "nowhere", "%")


class TestScratch:
    def test_pin_writes_to_shared_folder(self, spark):
        pinned_df = pin(make_df("a int", 1), "rows")
        assert all(
            shared_folder(spark).removeprefix("file:") in f
            for f in pinned_df.inputFiles()
        )

    def test_pinned_context_deletes_files_on_exit(self, spark):
        with pinned(make_df("a int", 1), "rows") as pinned_df:
            file = Location(spark, pinned_df.inputFiles()[0])
            assert file.exists()
        assert not file.exists()

    def test_releasing_pins_deletes_files_from_worker_threads(self, spark):
        with releasing_pins():
            pinned_dfs = parallel_map(
                spark, lambda label: pin(make_df("a int", 1), label), "ab"
            )
            files = [Location(spark, df.inputFiles()[0]) for df in pinned_dfs]
            assert all(file.exists() for file in files)
        assert not any(file.exists() for file in files)
        assert pin(make_df("a int", 1), "rows").count() == 1

    def test_ancestors_cleans_up_intermediate_results(self, spark):
        count_before = scratch_folder(spark).count("*")
        operators.ancestors(
            spark.range(9).selectExpr("id", "id + 1 AS parent"), "id", "parent"
        )
        assert scratch_folder(spark).count("*") == count_before + 1

    def test_shared_folder_requires_checkpoint_dir_on_cluster(self):
        spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        session = SimpleNamespace(
            sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///c"}
        )
        assert shared_folder(session) == "hdfs:///c"
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
