import random
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, collect_list, count
from pyspark.sql.types import DoubleType, LongType, StructType

from slotledger import operators
from slotledger.operators.components import connected_components
from slotledger.schema import MONEY_TYPE
from slotledger.sources.tables import create_small_df
from tests.support import assert_rows_equal, march


def test_columns_are_selected_by_exact_name(spark):
    df = create_small_df(spark, [(1, 2)], "`a.b` int, c int")
    assert_rows_equal(operators.select_columns(df, ["c", "a.b"]), [(2, 1)])
    with pytest.raises(KeyError, match="C"):
        operators.select_columns(df, ["C"])


def test_conform_to_schema_adds_drops_reorders_and_casts_columns(spark):
    target_schema = StructType.fromDDL("c bigint, missing date, a string")
    df = create_small_df(spark, [("x", True, 3)], "a string, extra boolean, c int")
    conformed_df = operators.conform_to_schema(df, target_schema)
    assert conformed_df.dtypes == [
        ("c", "bigint"),
        ("missing", "date"),
        ("a", "string"),
    ]
    assert_rows_equal(conformed_df, [(3, None, "x")])


def test_renames_are_applied_simultaneously(spark):
    df = create_small_df(spark, [(1, 2, 3)], "a int, b int, c int")
    renamed_df = operators.rename_by_mapping(df, {"a": "b", "b": "a", "unknown": "c"})
    assert renamed_df.first().asDict() == {"b": 1, "a": 2, "c": 3}


def test_with_constants_preserves_existing_column_types(spark):
    df = create_small_df(spark, [(Decimal(5),)], "cost decimal(18,2)")
    result_df = operators.with_constants(df, {"cost": 0, "n": 0, "label": "x"})
    assert result_df.dtypes == [
        ("cost", "decimal(18,2)"),
        ("n", "bigint"),
        ("label", "string"),
    ]
    assert_rows_equal(result_df, [(0, 0, "x")])


def test_zero_where_treats_null_condition_as_false(spark):
    df = create_small_df(
        spark, [(999, 5), (1000, 5), (1000, None), (None, 5)], "id int, cost int"
    )
    zeroed_df = operators.zero_where(df, col("id") >= 1000, ["cost"])
    assert_rows_equal(zeroed_df, [(999, 5), (1000, 0), (1000, 0), (None, 5)])


def test_fill_missing_zero_fills_only_numeric_columns(spark):
    df = create_small_df(spark, [(None, None, None)], "n int, label string, other int")
    assert_rows_equal(operators.fill_missing(df, ["n", "label"]), [(0, None, None)])


def test_strict_cast_reports_unparseable_value(spark):
    target_types = {"id": LongType(), "cost": MONEY_TYPE, "n": DoubleType()}
    schema = "id string, cost string, n int"
    valid_df = create_small_df(
        spark, [("1001.0", " 2.5", 1), (" ", None, None)], schema
    )
    assert_rows_equal(
        operators.cast_numeric(valid_df, target_types),
        [(1001, Decimal("2.5"), 1.0), (None,) * 3],
    )

    invalid_df = create_small_df(spark, [("1", "abc", 1)], schema)
    assert_rows_equal(
        operators.cast_numeric(invalid_df, target_types, strict=False), [(1, None, 1.0)]
    )
    with pytest.raises(PySparkException, match="cost is not a readable number: abc"):
        operators.cast_numeric(invalid_df, target_types).collect()


def test_date_filters_handle_null_dates(spark):
    df = create_small_df(
        spark, [(march(1),), (march(2),), (march(3),), (None,)], "dt date"
    )
    assert_rows_equal(
        operators.filter_date_range(df, start=march(2), before=march(3)), [(march(2),)]
    )
    assert operators.filter_date_range(df).count() == 3
    assert_rows_equal(
        operators.drop_dates(df, {march(1), march(2)}), [(march(3),), (None,)]
    )


def test_leading_rows_are_skipped_by_seq_not_by_position(spark):
    df = create_small_df(
        spark, [("c", 9), ("a", -1), ("b", 4)], "name string, seq bigint"
    )
    assert_rows_equal(operators.skip_leading_rows(df.repartition(3), 2), [("c", 9)])
    assert operators.skip_leading_rows(df, 0).count() == 3
    derived_df = operators.skip_leading_rows(
        df.select("name"), 1, source=df, keys=["name"]
    )
    assert_rows_equal(derived_df, [("b",), ("c",)])


@pytest.mark.parametrize("partitions", [1, 5])
def test_dedup_first_keeps_entire_first_row_regardless_of_partitioning(
    spark, partitions
):
    rows = [(1, 7, "later"), (1, 2, None), (None, 5, "b"), (None, 3, "a")]
    df = create_small_df(spark, rows, "k int, seq bigint, v string").repartition(
        partitions
    )
    deduplicated_df = operators.dedup_first(df, ["k"], copies=count("*"))
    assert_rows_equal(deduplicated_df, [(1, 2, None, 2), (None, 3, "a", 2)])


def test_priority_union_prefers_earlier_table_over_lower_seq(spark):
    preferred_df = create_small_df(spark, [(1, 90)], "k int, seq bigint")
    fallback_df = create_small_df(
        spark, [(1, 1, "x"), (2, 2, "y")], "k int, seq bigint, v string"
    )
    assert_rows_equal(
        operators.priority_union([preferred_df, fallback_df], ["k"]),
        [(1, 90, None), (2, 2, "y")],
    )


def test_sum_by_key_drops_null_keys_and_treats_null_values_as_zero(spark):
    df = create_small_df(
        spark, [(0, 2), (0, 2), (1, None), (None, 5)], "k int, n bigint"
    )
    assert_rows_equal(operators.sum_by_key(df, ["k"], ["n"]), [(0, 4), (1, 0)])


def test_set_operations_return_distinct_keys(spark):
    left_df = create_small_df(
        spark, zip([march(1), march(1), march(2), march(2), None]), "dt date"
    )
    right_df = create_small_df(spark, zip([march(2), march(3), None]), "dt date")
    assert_rows_equal(operators.missing_keys(left_df, right_df, ["dt"]), [(march(1),)])
    assert_rows_equal(operators.overlap_dates(left_df, right_df), [(march(2),)])


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="id"):
        operators.lookup(
            spark.range(1), create_small_df(spark, [(0,)], "id int"), ["id"]
        )


def test_enrichment_applies_fallback_per_column(spark):
    facts_df = create_small_df(
        spark, [(1, 1), (2, 1), (3, 1), (1, 2), (1, None)], "day int, slot int"
    )
    schedule_df = create_small_df(
        spark,
        [
            (None, 1, 1, "fallback", 50),
            (1, 1, 2, None, 10),
            (1, 1, 3, "repeat", 11),
            (2, 1, 4, "own", None),
            (1, None, 5, "no slot", 12),
        ],
        "day int, slot int, seq int, label string, cost int",
    )
    enriched_df = operators.enrich_with_fallback(
        facts_df, schedule_df, ["day", "slot"], ["slot"], ["seq"], {"cost": 0}
    )
    matched_df, unmatched_df = operators.split_unmatched(enriched_df, "matched")
    assert_rows_equal(
        matched_df, [(1, 1, "fallback", 10), (2, 1, "own", 0), (3, 1, "fallback", 0)]
    )
    assert_rows_equal(unmatched_df, [(1, 2, None, None), (1, None, None, None)])


def test_override_writes_nulls_and_overlay_ignores_them(spark):
    schema = "k int, gate int, v int"
    base_df = create_small_df(
        spark, [(1, 1, 1), (1, 1, 1), (2, 2, 2), (None, 3, 3)], schema
    )
    updates_df = create_small_df(
        spark, [(1, 10, None), (2, None, 20), (None, 0, 0), (4, 4, 4)], schema
    )
    assert_rows_equal(
        operators.override_rows(base_df, updates_df, ["k"], ["gate", "v"], "gate"),
        [(1, 10, None), (1, 10, None), (2, 2, 2), (None, 3, 3)],
    )
    assert_rows_equal(
        operators.overlay_cells(base_df, updates_df, ["k"], ["gate", "v"]),
        [(1, 10, 1), (1, 10, 1), (2, 2, 20), (None, 3, 3)],
    )


def test_changed_rows_is_null_safe_and_treats_nans_as_equal(spark):
    df = create_small_df(
        spark, [(1, None), (2, 0.0), (3, float("nan"))], "k int, v double"
    )
    changed_df = operators.changed_rows(
        df, ["v"], lambda input_df: operators.fill_missing(input_df, ["v"])
    )
    assert_rows_equal(changed_df.select("k", "before.v", "v"), [(1, None, 0.0)])


def test_duplicate_project_ids_do_not_fan_out_rows(spark):
    history_df = create_small_df(spark, zip([1, 1, 2, None]), "project_id bigint")
    project_ids_df = create_small_df(spark, zip([1, 1, None]), "project_id bigint")
    assert_rows_equal(operators.keep_projects(history_df, project_ids_df), [(1,), (1,)])


def test_connected_components_on_long_chain_star_and_random_edges(spark):
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(1500)] + [(-1, -n) for n in range(2, 800)]
    edges += [
        (rng.randrange(5000, 5600), rng.randrange(5000, 5600)) for _ in range(300)
    ]
    expected_by_node = {}
    for a, b in edges:
        if a != b:
            merged = expected_by_node.get(a, frozenset([a])) | expected_by_node.get(
                b, frozenset([b])
            )
            expected_by_node |= dict.fromkeys(merged, merged)

    components_df = connected_components(
        create_small_df(spark, edges * 2, "a bigint, b bigint")
    )
    actual = components_df.groupBy("component").agg(collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in actual) == sorted(
        map(sorted, set(expected_by_node.values()))
    )
    assert all(component in nodes for component, nodes in actual)
