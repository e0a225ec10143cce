import pytest
from pyspark.sql.types import StructType

from starload.operators.profiling import profile_columns
from starload.operators.schema import (
    SchemaError,
    align_to_schema,
    coerce_for_database,
    conform_to_schema,
    cast_or_fail,
    fill_blank,
    normalize_column_names,
)
from tests.support import to_multiset


def test_normalize_column_names_is_idempotent(frame):
    df = normalize_column_names(frame("`row-id` int, `a.b-c` string", [(1, "x-y")]))
    assert df.columns == normalize_column_names(df).columns == ["ROW_ID", "A.B_C"]
    assert df.collect() == [(1, "x-y")]


@pytest.mark.parametrize("names", [("a-b", "a_b"), ("id", "ID")])
def test_normalize_column_names_raises_on_collision(spark, names):
    with pytest.raises(SchemaError, match="several columns"):
        normalize_column_names(spark.range(1).select("id", "id").toDF(*names))


def test_coercion_uses_data_type_not_column_name(frame):
    df = coerce_for_database(
        frame("active tinyint, `n.o` boolean, d date", [(1, False, None)])
    )
    assert df.dtypes == [("active", "bigint"), ("n.o", "string"), ("d", "date")]
    assert df.collect() == [(1, "False", None)]


def test_fill_blank_replaces_null_and_nan_but_not_nan_string(frame):
    df = frame(
        "a double, b int, c string", [(float("nan"), None, "NaN"), (4.0, 0, None)]
    )
    assert fill_blank(df).collect() == [("", "", "NaN"), ("4.0", "0", "")]


def test_align_reorders_renames_and_widens_columns(frame):
    target_schema = StructType.fromDDL("A bigint, B string")
    df = align_to_schema(frame("b boolean, a int", [(True, 1)]), target_schema)
    assert (df.dtypes, df.collect()) == (
        [("A", "bigint"), ("B", "string")],
        [(1, "True")],
    )


@pytest.mark.parametrize("columns", ["a int", "a int, b int, c int", "a double, b int"])
def test_align_raises_on_column_mismatch_or_lossy_cast(frame, columns):
    with pytest.raises(SchemaError):
        align_to_schema(frame(columns, []), StructType.fromDDL("A bigint, B bigint"))


def test_conform_reports_every_column_that_fails_to_cast(frame):
    df = frame("flag string, n bigint", [("true", 1), ("", None), ("maybe", 2**40)])
    accepted_df, rejected_df = conform_to_schema(
        df, StructType.fromDDL("N int, NOTE string, FLAG boolean")
    )
    assert accepted_df.collect() == [(1, None, True), (None, None, None)]
    assert rejected_df.collect() == [("maybe", 2**40, "bad_n,bad_flag")]


def test_conform_rejects_fractions_instead_of_truncating(frame):
    accepted_df, rejected_df = conform_to_schema(
        frame("n double", [(7.0,), (7.5,)]), StructType.fromDDL("N int")
    )
    assert (accepted_df.collect(), rejected_df.collect()) == ([(7,)], [(7.5, "bad_n")])


def test_conform_raises_on_extra_column(frame):
    with pytest.raises(SchemaError, match="EXTRA"):
        conform_to_schema(frame("n int, extra int", []), StructType.fromDDL("N int"))


def test_cast_or_fail_raises_on_invalid_value(frame):
    df = cast_or_fail(frame("n string", [("1",), ("x",)]), StructType.fromDDL("n int"))
    with pytest.raises(Exception, match="bad_n"):
        df.collect()


def test_profile_computes_column_statistics(frame):
    df = frame(
        "A string, b int", [("b", None), ("a", None), ("", None), (" 1", None)] * 2
    )
    assert to_multiset(profile_columns(df)) == to_multiset(
        [("a", 8, 0, 2, 2, 4, 2, " 1", 2), ("b", 8, 8, 0, 0, 0, None, None, 0)]
    )


def test_profile_of_an_empty_table_lists_its_columns(frame):
    assert profile_columns(frame("a string", [])).collect() == [
        ("a", 0, 0, 0, 0, 0, None, None, 0)
    ]
