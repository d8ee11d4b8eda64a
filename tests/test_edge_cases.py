"""Small made-up tables that hold what large ones rarely show: empty groups, no variance, long prefixes."""

from pyspark.sql import functions as F

from sparkstudy.functions import phones
from sparkstudy.operators import contacts, inference
from sparkstudy.sources import export


def test_pooled_test_of_an_absent_group_is_null(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 4.0)], "g string, x double")
    row = inference.two_sample_ttest(df, "x", "g", "a", "b", equal_var=True).first()
    assert (row.n1, row.statistic, row.p_value) == (3, None, None)


def test_tukey_without_variance_within_groups(spark):
    df = spark.createDataFrame([(g, x) for g, x in (("a", 1.0), ("b", 1.0), ("c", 3.0)) for _ in range(4)], "g string, x double")
    got = {(r.group1, r.group2): (r.meandiff, r.p_adj) for r in inference.tukey_hsd(df, "x", "g").collect()}
    assert got == {("a", "b"): (0.0, 1.0), ("a", "c"): (2.0, 0.0), ("b", "c"): (2.0, 0.0)}


def test_empty_export_reads_back_empty(spark, tmp_path):
    empty = spark.createDataFrame([], "name string, tag string")
    export.write_partitioned(empty, str(tmp_path / "lists"), "tag")
    assert export.read_partitioned(spark, str(tmp_path / "lists"), empty.schema).count() == 0


def test_longest_prefix_of_many_places_wins(spark):
    places = spark.range(50_000).select(F.concat(F.lit("9"), F.lpad(F.col("id").cast("string"), 5, "0")).alias("prefix"),
                                        F.concat(F.lit("p"), "id").alias("location"))
    long = spark.createDataFrame([("7", "country"), ("7812", "city"), ("7812000000000001", "house")], "prefix string, location string")
    numbers = spark.createDataFrame([("78120000000000012",), ("78121",), ("7999",), ("900042123",), ("5",), (None,)], "d string")
    got = {r.d: r.place for r in phones.with_location(numbers, "d", places.union(long), "place").collect()}
    assert got == {"78120000000000012": "house", "78121": "city", "7999": "country", "900042123": "p42", "5": "unknown", None: None}


def test_calling_codes_of_any_length(spark):
    plan = spark.createDataFrame([("7", [10]), ("1234", [3])], "calling_code string, lengths array<int>")
    lines = spark.createDataFrame([(1, "+7 (812) 000-00-01; +1234 567"), (2, "8 900 000 00 05")], "row_id long, phone string")
    got = [(r.row_id, r.pos, r.status, r.calling_code, r.national) for r in contacts.pieces(lines, plan).orderBy("row_id", "pos").collect()]
    assert got == [(1, 1, "possible", "7", "8120000001"), (1, 2, "possible", "1234", "567"), (2, 1, "unparsable", None, None)]


def test_distinct_estimate_of_small_groups_is_near_exact(spark):
    df = spark.range(400 * 45).select((F.col("id") % 400).alias("g"), F.concat(F.lit("+7"), F.col("id")).alias("n"))
    off = df.groupBy("g").agg(F.hll_sketch_estimate(F.hll_sketch_agg("n", 14)).alias("n")).where("abs(n - 45) > 0.9")
    assert off.count() == 0
