"""Jobs over the staff table (``employees``): profiles, breakdowns and tests
behind an attrition study. Each job is a function of ``(spark, tables_dir)``
returning a DataFrame; the SQL constants state the same results in plain SQL
over a view named ``employees`` and serve as tests of the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkstudy.functions.pvalues import verdict
from sparkstudy.operators import classify, correlation, distributions, inference, profile
from sparkstudy.operators.ordering import average_rank, positions, present
from sparkstudy.session import materialize, run_folder
from sparkstudy.sources import export
from sparkstudy.sources.tables import read_table

# The five continuous features, in the order used by every feature report.
FEATURES = ["satisfaction_level", "last_evaluation", "number_project", "average_montly_hours", "time_spend_company"]
# Every numeric column of the table except the id.
NUMERIC_COLUMNS = FEATURES + ["Work_accident", "left", "promotion_last_5years"]
CATEGORICAL_COLUMNS = ["department", "salary", "Work_accident", "left", "promotion_last_5years"]
SALARY_LEVELS = ["low", "medium", "high"]


def employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "employees")


# --- audits and profiles ---------------------------------------------------------

def employee_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, row count and non-missing count (NULL and NaN missing) of every column."""
    return profile.null_profile(employees(spark, tables_dir)).orderBy("position").drop("position")


EMPLOYEE_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, '{t}' AS data_type, count(*) AS n_rows,
       count("{c}") FILTER (WHERE {'CAST("' + c + '" AS VARCHAR) NOT LIKE' + " '%nan'" if t == 'double' else 'true'}) AS n_non_null
FROM employees"""
    for c, t in [("employee_id", "bigint"), ("satisfaction_level", "double"), ("last_evaluation", "double"),
                 ("number_project", "bigint"), ("average_montly_hours", "bigint"), ("time_spend_company", "bigint"),
                 ("Work_accident", "int"), ("left", "int"), ("promotion_last_5years", "int"),
                 ("department", "string"), ("salary", "string")])


def employee_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of each numeric column."""
    return profile.describe(employees(spark, tables_dir), NUMERIC_COLUMNS)


EMPLOYEE_DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(v) FILTER (ok) AS count, avg(v) FILTER (ok) AS mean,
       stddev_samp(v) FILTER (ok) AS std, min(v) FILTER (ok) AS min, quantile_cont(v, 0.25) FILTER (ok) AS p25,
       quantile_cont(v, 0.5) FILTER (ok) AS p50, quantile_cont(v, 0.75) FILTER (ok) AS p75, max(v) FILTER (ok) AS max
FROM (SELECT CAST("{c}" AS DOUBLE) AS v FROM employees)""".replace("(ok)", "(WHERE NOT (CAST(v AS VARCHAR) LIKE '%nan'))")
    for c in NUMERIC_COLUMNS)


def employee_numeric_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """mean, median, mode (smallest on ties), sample std, min, max, range of each feature."""
    return profile.numeric_profile(employees(spark, tables_dir), FEATURES)


EMPLOYEE_NUMERIC_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, avg(v) FILTER (ok) AS mean, quantile_cont(v, 0.5) FILTER (ok) AS median,
       (SELECT v2 FROM (SELECT CAST("{c}" AS DOUBLE) AS v2 FROM employees)
        GROUP BY v2 HAVING CAST(v2 AS VARCHAR) NOT LIKE '%nan' ORDER BY count(*) DESC, v2 LIMIT 1) AS mode,
       stddev_samp(v) FILTER (ok) AS std, min(v) FILTER (ok) AS min, max(v) FILTER (ok) AS max,
       max(v) FILTER (ok) - min(v) FILTER (ok) AS range
FROM (SELECT CAST("{c}" AS DOUBLE) AS v FROM employees)""".replace("(ok)", "(WHERE NOT (CAST(v AS VARCHAR) LIKE '%nan'))")
    for c in FEATURES)


def employee_category_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff per department and per salary level with percent and rank."""
    return profile.frequency_table(employees(spark, tables_dir), ["department", "salary"]).select(
        "column_name", "value", "n", "pct", "rank")


EMPLOYEE_CATEGORY_FREQUENCY_SQL = """
WITH long AS (
  SELECT 'department' AS column_name, department AS value FROM employees WHERE department IS NOT NULL
  UNION ALL SELECT 'salary', salary FROM employees WHERE salary IS NOT NULL),
counts AS (SELECT column_name, value, count(*) AS n FROM long GROUP BY ALL)
SELECT column_name, value, n,
       round_even(100.0 * n / sum(n) OVER (PARTITION BY column_name), 3) AS pct,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS INTEGER) AS rank
FROM counts
"""


def employee_profile_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every column profiled in one long table: numeric statistics for double and
    bigint columns (the id aside), counts and percents for int and string columns."""
    emp = employees(spark, tables_dir)
    numeric_cols = [f.name for f in emp.schema.fields
                    if f.dataType.simpleString() in ("double", "bigint") and f.name != "employee_id"]
    categorical_cols = [f.name for f in emp.schema.fields if f.dataType.simpleString() in ("int", "string")]
    stats = ["mean", "median", "mode", "std", "min", "max", "range"]
    num = profile.numeric_profile(emp, numeric_cols)
    num_long = num.unpivot(["column_name"], stats, "stat", "value").select(
        "column_name", F.lit("numeric").alias("kind"), "stat", F.lit(None).cast("string").alias("category"),
        F.col("value").cast("double").alias("value"))
    freq = profile.frequency_table(emp, categorical_cols)
    cat_long = (freq.select("column_name", F.col("value").alias("category"),
                            F.col("n").cast("double").alias("count"), F.col("pct").cast("double").alias("pct"))
                    .unpivot(["column_name", "category"], ["count", "pct"], "stat", "value")
                    .select("column_name", F.lit("categorical").alias("kind"), "stat", "category", "value"))
    return num_long.unionByName(cat_long)


def department_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff with a present satisfaction score per department and per
    (department, salary), largest first, in one aggregate with grouping sets."""
    emp = employees(spark, tables_dir).where(F.col("department").isNotNull())
    counted = emp.withColumn("_c", present("satisfaction_level").cast("int"))
    # Rollup gives (department) and (department, salary); the grand total is dropped.
    rolled = (counted.rollup("department", "salary")
                     .agg(F.sum("_c").cast("long").alias("n"), F.grouping_id().alias("_gid")))
    levels = (rolled.where(F.col("department").isNotNull() & (F.col("_gid") < 3))
                    .where((F.col("_gid") == 1) | F.col("salary").isNotNull())
                    .withColumn("level", F.when(F.col("_gid") == 1, F.lit("department")).otherwise(F.lit("department_salary"))))
    rank_w = Window.partitionBy("level").orderBy(F.desc("n"), F.asc("department"), F.asc_nulls_first("salary"))
    return levels.select("level", "department", "salary", "n",
                         F.row_number().over(rank_w).cast("int").alias("rank"))


DEPARTMENT_HEADCOUNT_SQL = """
WITH g AS (
  SELECT 'department' AS level, department, CAST(NULL AS VARCHAR) AS salary,
         count(*) FILTER (WHERE satisfaction_level IS NOT NULL AND NOT (CAST(satisfaction_level AS VARCHAR) LIKE '%nan')) AS n
  FROM employees WHERE department IS NOT NULL GROUP BY department
  UNION ALL
  SELECT 'department_salary', department, salary,
         count(*) FILTER (WHERE satisfaction_level IS NOT NULL AND NOT (CAST(satisfaction_level AS VARCHAR) LIKE '%nan'))
  FROM employees WHERE department IS NOT NULL AND salary IS NOT NULL GROUP BY department, salary)
SELECT level, department, salary, n,
       CAST(row_number() OVER (PARTITION BY level ORDER BY n DESC, department, salary NULLS FIRST) AS INTEGER) AS rank
FROM g
"""


def department_salary_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per department spread into high, medium and low salary columns."""
    return profile.crosstab(employees(spark, tables_dir), "department", "salary", ["high", "medium", "low"],
                            "satisfaction_level", ["high_salary", "medium_salary", "low_salary"])


DEPARTMENT_SALARY_CROSSTAB_SQL = """
SELECT department,
       nullif(count(*) FILTER (WHERE salary = 'high' AND satisfaction_level IS NOT NULL AND NOT (CAST(satisfaction_level AS VARCHAR) LIKE '%nan')), 0) AS high_salary,
       nullif(count(*) FILTER (WHERE salary = 'medium' AND satisfaction_level IS NOT NULL AND NOT (CAST(satisfaction_level AS VARCHAR) LIKE '%nan')), 0) AS medium_salary,
       nullif(count(*) FILTER (WHERE salary = 'low' AND satisfaction_level IS NOT NULL AND NOT (CAST(satisfaction_level AS VARCHAR) LIKE '%nan')), 0) AS low_salary
FROM employees WHERE department IS NOT NULL GROUP BY department
"""


def department_attrition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per department and stayed/left status: mean satisfaction and hours and the
    promotion share of all staff (``pct_of_total``) and of the group."""
    emp = employees(spark, tables_dir)
    total = emp.agg(F.count(F.lit(1)).alias("_total"))
    sat = F.when(present("satisfaction_level"), F.col("satisfaction_level"))
    groups = (emp.where(F.col("department").isNotNull())
                 .groupBy("department", "left")
                 .agg(F.count(F.lit(1)).alias("n"), F.avg(sat).alias("mean_satisfaction"),
                      F.avg("average_montly_hours").alias("mean_hours"),
                      F.sum("promotion_last_5years").alias("_promoted")))
    # The total is one row: a proven size bound for the broadcast.
    out = (groups.withColumn("_one", F.lit(1))
                 .join(F.broadcast(total.withColumn("_one", F.lit(1))), on="_one").drop("_one"))
    status = F.when(F.col("left") == 0, F.lit("stayed")).when(F.col("left") == 1, F.lit("left"))
    return out.select("department", status.alias("status"), "n", "mean_satisfaction", "mean_hours",
                      (F.lit(100.0) * F.col("_promoted") / F.col("_total")).alias("pct_of_total"),
                      (F.lit(100.0) * F.col("_promoted") / F.col("n")).alias("pct_of_group"))


DEPARTMENT_ATTRITION_SUMMARY_SQL = """
SELECT department, CASE WHEN "left" = 0 THEN 'stayed' WHEN "left" = 1 THEN 'left' END AS status,
       count(*) AS n,
       avg(satisfaction_level) FILTER (WHERE NOT (CAST(satisfaction_level AS VARCHAR) LIKE '%nan')) AS mean_satisfaction,
       avg(average_montly_hours) AS mean_hours,
       100.0 * sum(promotion_last_5years) / (SELECT count(*) FROM employees) AS pct_of_total,
       100.0 * sum(promotion_last_5years) / count(*) AS pct_of_group
FROM employees WHERE department IS NOT NULL GROUP BY department, "left"
"""


def attrition_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leavers against stayers, over all staff (level 'status') and by salary (level
    'status_salary'): group size, mean satisfaction and projects, and those promoted in
    five years as percent of all staff and of the group. A missing salary counts only
    in the first level."""
    emp = employees(spark, tables_dir).where(F.col("left").isin(0, 1))
    status = F.when(F.col("left") == 0, F.lit("stayed")).otherwise(F.lit("left")).alias("status")
    sums = emp.groupBy(status, "salary").agg(
        F.count("*").alias("n"), F.sum(F.when(present("satisfaction_level"), F.col("satisfaction_level"))).alias("satisfaction"),
        F.count_if(present("satisfaction_level")).alias("rated"), F.sum("number_project").alias("projects"),
        F.count_if(F.col("promotion_last_5years") == 1).alias("promoted"))
    # From here on there is one row for each status and salary.
    overall = sums.select("*", F.explode(F.when(F.col("salary").isNull(), F.array(F.lit("status"))).otherwise(
        F.array(F.lit("status"), F.lit("status_salary")))).alias("level"))
    groups = overall.groupBy("level", "status", F.when(F.col("level") == "status_salary", F.col("salary")).alias("salary")).agg(
        *[F.sum(c).alias(c) for c in ("n", "satisfaction", "rated", "projects", "promoted")])
    everyone = F.lit(employees(spark, tables_dir).count())
    return groups.select("level", "status", "salary", "n", F.try_divide("satisfaction", "rated").alias("mean_satisfaction"),
                         (F.col("projects") / F.col("n")).alias("mean_projects"), (100.0 * F.col("promoted") / everyone).alias("pct_of_total"),
                         (100.0 * F.col("promoted") / F.col("n")).alias("pct_of_group"))


ATTRITION_STATUS_SUMMARY_SQL = """
WITH e AS (SELECT *, CASE "left" WHEN 0 THEN 'stayed' WHEN 1 THEN 'left' END AS status FROM employees),
levels AS (SELECT 'status' AS level, status, CAST(NULL AS VARCHAR) AS salary, e.* EXCLUDE (status, salary) FROM e
           UNION ALL SELECT 'status_salary', status, salary, e.* EXCLUDE (status, salary) FROM e WHERE salary IS NOT NULL)
SELECT level, status, salary, count(*) AS n, avg(satisfaction_level) FILTER (WHERE NOT isnan(satisfaction_level)) AS mean_satisfaction,
       avg(number_project) AS mean_projects, 100.0 * count(*) FILTER (WHERE promotion_last_5years = 1) / (SELECT count(*) FROM employees) AS pct_of_total,
       100.0 * count(*) FILTER (WHERE promotion_last_5years = 1) / count(*) AS pct_of_group
FROM levels WHERE status IS NOT NULL GROUP BY level, status, salary"""


def employee_distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values (as text, sorted) of each categorical column, with NULL counted."""
    return profile.distinct_values(employees(spark, tables_dir), CATEGORICAL_COLUMNS)


# --- tests ---------------------------------------------------------------------------

def hours_salary_welch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Welch's t-test of monthly hours, low against high salary."""
    return inference.two_sample_ttest(employees(spark, tables_dir), "average_montly_hours", "salary", "low", "high")


def hours_salary_welch_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same Welch test within every department, all segments in one aggregate."""
    emp = employees(spark, tables_dir).where(F.col("department").isNotNull())
    return inference.two_sample_ttest(emp, "average_montly_hours", "salary", "low", "high",
                                      by=["department"]).drop("group1", "group2")


def hours_salary_levene(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median-centred Levene test of monthly hours: low against high salary, and all three levels."""
    emp = employees(spark, tables_dir).where(F.col("salary").isin(*SALARY_LEVELS))
    variant = F.explode(F.when(F.col("salary") == "medium", F.array(F.lit("all_levels")))
                        .otherwise(F.array(F.lit("low_high"), F.lit("all_levels"))))
    tagged = emp.select("salary", "average_montly_hours", variant.alias("variant"))
    return inference.levene(tagged, "average_montly_hours", "salary", by=["variant"])


# --- ranks and correlation ---------------------------------------------------------------

def spearman_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank correlation of every ordered pair of the five continuous features."""
    return correlation.spearman_matrix(employees(spark, tables_dir), FEATURES).select("feature1", "feature2", "rho")


def correlation_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct feature pair once with |rho|."""
    pairs = correlation.spearman_pairs(employees(spark, tables_dir), FEATURES)
    return correlation.correlation_pairs(pairs).select("feature1", "feature2", "abs_correlation")


def extreme_correlation_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most and the least correlated feature pair."""
    return correlation.extreme_pairs(correlation.spearman_pairs(employees(spark, tables_dir), FEATURES))


def spearman_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank correlation of every feature pair within each department, one job for all."""
    emp = employees(spark, tables_dir).where(F.col("department").isNotNull())
    pairs = correlation.spearman_pairs(emp, FEATURES, keys=["department"])
    return pairs.where(F.col("pos1") < F.col("pos2")).select("department", "feature1", "feature2", "n", "rho")


def feature_average_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct value of each feature with its count and mean rank."""
    long = inference.long_values(employees(spark, tables_dir), FEATURES)
    r = average_rank(long, "value", ["feature"])
    return r.select("feature", "value", "n", "avg_rank")


FEATURE_AVERAGE_RANK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS feature, v AS value, count(*) AS n,
       (SELECT count(*) FROM employees e2 WHERE CAST(e2."{c}" AS DOUBLE) < v
          AND CAST(e2."{c}" AS VARCHAR) NOT LIKE '%nan') + (count(*) + 1) / 2.0 AS avg_rank
FROM (SELECT CAST("{c}" AS DOUBLE) AS v FROM employees WHERE "{c}" IS NOT NULL AND CAST("{c}" AS VARCHAR) NOT LIKE '%nan')
GROUP BY v""" for c in FEATURES)


# --- distribution tables -----------------------------------------------------------------

def employee_normality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shapiro-Wilk and D'Agostino-Pearson for each continuous feature, one job."""
    long = inference.long_values(employees(spark, tables_dir), FEATURES)
    return inference.normality_report(long, "value", ["feature"])


def employee_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot numbers of monthly hours per salary level and stay/leave status."""
    emp = employees(spark, tables_dir).where(F.col("salary").isNotNull())
    b = distributions.box_stats_iqr_whiskers(emp, "average_montly_hours", ["salary", "left"])
    return b.select("salary", "left", "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "n_outliers")


EMPLOYEE_BOX_STATS_SQL = """
WITH s AS (SELECT salary, "left", CAST(average_montly_hours AS DOUBLE) AS x FROM employees WHERE salary IS NOT NULL),
q AS (SELECT salary, "left", count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM s GROUP BY salary, "left"),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.salary, f."left", f.n, f.q1, f.median, f.q3, f.iqr,
       (SELECT min(x) FROM s WHERE s.salary = f.salary AND s."left" = f."left" AND x >= f.lo) AS lower_whisker,
       (SELECT max(x) FROM s WHERE s.salary = f.salary AND s."left" = f."left" AND x <= f.hi) AS upper_whisker,
       (SELECT count(*) FROM s WHERE s.salary = f.salary AND s."left" = f."left" AND (x < f.lo OR x > f.hi)) AS n_outliers
FROM f
"""


def employee_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal-width histogram of each feature with as many bins as distinct values."""
    long = inference.long_values(employees(spark, tables_dir), FEATURES)
    return distributions.histogram(long, "value", ["feature"])


def employee_kde(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density of each feature on a 200-point grid."""
    long = inference.long_values(employees(spark, tables_dir), FEATURES)
    return distributions.kde(long, "value", ["feature"])


def employee_normal_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normal fit of each feature and its squared error against a 100-bin density histogram."""
    long = inference.long_values(employees(spark, tables_dir), FEATURES)
    return distributions.normal_fit(long, "value", ["feature"])


def employee_qq_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normal quantile plot points of each feature."""
    long = inference.long_values(employees(spark, tables_dir), FEATURES)
    return distributions.qq_points(long, "value", ["feature"])


def employee_pair_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binned joint counts of every feature pair, split by stay/leave status."""
    return distributions.pair_density(employees(spark, tables_dir), FEATURES, "left").select(
        "feature1", "feature2", "left", "xbin", "ybin", "n")


# --- attrition classifier ----------------------------------------------------------------------

MODEL_FEATURES = FEATURES + ["Work_accident", "promotion_last_5years"]


def employee_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staff row with split 'train' or 'test': seed 42, 30% test, unstratified."""
    return classify.train_test_split(employees(spark, tables_dir), 0.3, seed=42)


def _split_complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify.complete_rows(employee_train_test_split(spark, tables_dir), MODEL_FEATURES)


def employee_standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven model features standardised with the training rows' statistics."""
    rows = _split_table(spark, tables_dir)
    stats = classify.scaler_stats(rows.where(F.col("split") == "train"), MODEL_FEATURES)
    return classify.standard_scale(rows, stats, MODEL_FEATURES).select("employee_id", "left", "split", *MODEL_FEATURES)


def attrition_lda_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear discriminant model of leaving on all complete rows: priors, means, pooled covariance."""
    rows = classify.complete_rows(employees(spark, tables_dir), MODEL_FEATURES)
    return classify.lda_fit(rows, MODEL_FEATURES, "left").as_table(spark)


def attrition_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which staff features drive the predicted leaving: discriminant coefficients on standardised features, ranked."""
    rows = classify.complete_rows(employees(spark, tables_dir), MODEL_FEATURES).where(F.col("left").isin(0, 1))
    model = classify.lda_fit(rows, MODEL_FEATURES, "left")
    if not model.labels:
        return spark.createDataFrame([(f, None, None) for f in MODEL_FEATURES], "feature string, coefficient double, rank int")
    return spark.createDataFrame(model.importance(), "feature string, coefficient double, rank int")


def attrition_lda_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted leaving for every complete row, with the model fitted on all of them."""
    rows = classify.complete_rows(employees(spark, tables_dir), MODEL_FEATURES)
    model = classify.lda_fit(rows, MODEL_FEATURES, "left")
    return model.predict(rows).select("employee_id", "left", "predicted")


def _split_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The split rows, written once: fitting, scaling and scoring all read them,
    and recomputing the seeded split for each would repeat its shuffles."""
    return materialize(_split_complete(spark, tables_dir), "staff-split")


def _held_out(spark: SparkSession, tables_dir: str, features=None, scaled: bool = False,
              rows: DataFrame | None = None) -> DataFrame:
    features = list(features or MODEL_FEATURES)
    rows = rows if rows is not None else _split_table(spark, tables_dir)
    if scaled:
        stats = classify.scaler_stats(rows.where(F.col("split") == "train"), features)
        rows = classify.scaled_model_rows(rows, stats, features)
    model = classify.lda_fit(rows.where(F.col("split") == "train"), features, "left")
    return model.predict(rows.where(F.col("split") == "test"))


def attrition_prediction_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean squared error, mean absolute error and accuracy on the held-out rows."""
    return classify.prediction_metrics(_held_out(spark, tables_dir), "left")


def attrition_confusion_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion matrix, class totals and correct-to-wrong ratios on the held-out rows."""
    return classify.confusion_report(_held_out(spark, tables_dir), "left")


def attrition_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw against standardised features and seven against five features, on one split."""
    variants = [("raw7", MODEL_FEATURES, False), ("scaled7", MODEL_FEATURES, True), ("raw5", FEATURES, False)]
    rows = _split_table(spark, tables_dir)
    out = None
    for name, feats, scaled in variants:
        m = classify.prediction_metrics(_held_out(spark, tables_dir, feats, scaled, rows), "left").select(
            F.lit(name).alias("variant"), "n_test", "mse", "mae", "accuracy")
        out = m if out is None else out.unionByName(m)
    return out


def attrition_nonlinear_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted leaving for the held-out staff rows by a random forest, which finds the
    groups of leavers that no single straight line separates.

    The test rows are those of the seeded split; rows without all seven features are left out."""
    rows = _split_table(spark, tables_dir)
    train = rows.where((F.col("split") == "train") & F.col("left").isin(0, 1))
    test = rows.where(F.col("split") == "test").select("employee_id", "left", *MODEL_FEATURES)
    if train.select("left").distinct().count() < 2:
        # Nothing to tell apart: everyone is as the training rows are.
        only = train.select("left").first()
        return test.select("employee_id", "left", F.lit(only["left"] if only else None).cast("int").alias("predicted"))
    model = classify.forest_fit(train, MODEL_FEATURES, "left")
    return classify.forest_predict(model, test).select("employee_id", "left", "predicted")


def attrition_risk_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each member of staff is to leave, with the rank of that risk among those still employed.

    Everyone is scored by a forest learnt from other people, so their own past does not
    tell. Records exported twice count once; records without all seven features are left
    out. Equal risks share the lowest rank; leavers have none."""
    known = F.col("left").isin(0, 1)
    for f in MODEL_FEATURES:
        known = known & present(f)
    rows = materialize(employees(spark, tables_dir).where(known).distinct(), "staff")
    scored = materialize(classify.cross_fitted(rows, MODEL_FEATURES, "left", "employee_id"), "risks")
    scored = scored.withColumn("_safety", -F.col("probability"))
    ranks = positions(scored.where("left = 0"), "_safety").select("_safety", F.lit(0).alias("left"), (F.col("below") + 1).alias("risk_rank"))
    return scored.join(ranks, ["_safety", "left"], "left").select("employee_id", "department", "salary", "left", "probability", "risk_rank")


# --- intake -----------------------------------------------------------------------------------

def intake_rules() -> list[tuple[str, object]]:
    """(rule name, condition a valid row meets), checked in order; the first
    rule a row breaks is its quarantine reason."""
    def unit(c: str):
        return present(c) & (F.col(c) >= 0) & (F.col(c) <= 1)

    def flag(c: str):
        return F.col(c).isin(0, 1)

    return [
        ("satisfaction_level", unit("satisfaction_level")),
        ("last_evaluation", unit("last_evaluation")),
        ("number_project", F.col("number_project") >= 1),
        ("average_montly_hours", (F.col("average_montly_hours") >= 0) & (F.col("average_montly_hours") <= 744)),
        ("time_spend_company", F.col("time_spend_company") >= 0),
        ("Work_accident", flag("Work_accident")),
        ("left", flag("left")),
        ("promotion_last_5years", flag("promotion_last_5years")),
        ("salary", F.col("salary").isin(*SALARY_LEVELS)),
        ("department", F.length(F.trim(F.col("department"))) > 0),
    ]


def validate_employees(df: DataFrame) -> DataFrame:
    """Adds ``failed_rule``: the first broken rule, NULL for a good row."""
    failed = F.lit(None).cast("string")
    for name, ok in reversed(intake_rules()):
        failed = F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)).otherwise(failed)
    return df.withColumn("failed_rule", failed)


def intake(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> dict[str, DataFrame]:
    """Check schema and ranges, write quarantined rows with their reason and the
    clean table with identical rows collapsed (an aggregate, so a row exported
    many times collapses map-side); returns both as written."""
    emp = employees(spark, tables_dir)
    expected = {"employee_id": "bigint", "satisfaction_level": "double", "last_evaluation": "double",
                "number_project": "bigint", "average_montly_hours": "bigint", "time_spend_company": "bigint",
                "Work_accident": "int", "left": "int", "promotion_last_5years": "int", "department": "string",
                "salary": "string"}
    actual = {f.name: f.dataType.simpleString() for f in emp.schema.fields}
    if any(actual.get(c) != t for c, t in expected.items()):
        raise ValueError(f"staff table schema {actual} does not match {expected}")
    out = output_dir or run_folder(spark, "staff-intake")
    checked = validate_employees(emp.select(*expected))
    quarantine = export.write_table(checked.where(F.col("failed_rule").isNotNull()), f"{out}/quarantine")
    clean = export.write_table(checked.where(F.col("failed_rule").isNull()).drop("failed_rule").distinct(),
                               f"{out}/clean")
    return {"clean": clean, "quarantine": quarantine}


def employee_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean staff table, written and read back."""
    return intake(spark, tables_dir)["clean"]


# --- the whole study ----------------------------------------------------------------------------

def attrition_study_report(spark: SparkSession, tables_dir: str,
                           sections: list[str] | None = None) -> dict[str, DataFrame]:
    """Steps of the staff study over one input, persisted once so each step
    reads it from executor memory (recomputed from the files if a block is lost).

    Only the requested ``sections`` (all by default) are built: several steps
    write intermediates or fit a model while being built, so an unused step
    would still cost its jobs."""
    from pyspark import StorageLevel

    emp = employees(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    memo: dict[str, object] = {}

    def once(key, make):
        if key not in memo:
            memo[key] = make()
        return memo[key]

    def pairs():
        return once("pairs", lambda: correlation.spearman_pairs(emp, FEATURES))

    def rows():
        # The split feeds both fits, the scaler and the scoring: written once.
        return once("rows", lambda: materialize(
            classify.complete_rows(classify.train_test_split(emp, 0.3, seed=42), MODEL_FEATURES), "staff-split"))

    def model():
        return once("model", lambda: classify.lda_fit(rows().where(F.col("split") == "train"), MODEL_FEATURES, "left"))

    def scored():
        return once("scored", lambda: model().predict(rows().where(F.col("split") == "test")))

    def scaled_scored():
        def make():
            stats = classify.scaler_stats(rows().where(F.col("split") == "train"), MODEL_FEATURES)
            scaled = classify.scaled_model_rows(rows(), stats, MODEL_FEATURES)
            fit = classify.lda_fit(scaled.where(F.col("split") == "train"), MODEL_FEATURES, "left")
            return fit.predict(scaled.where(F.col("split") == "test"))
        return once("scaled_scored", make)

    builders = {
        "null_profile": lambda: profile.null_profile(emp),
        "numeric_profile": lambda: profile.numeric_profile(emp, FEATURES),
        "category_frequency": lambda: profile.frequency_table(emp, ["department", "salary"]),
        "normality": lambda: inference.normality_report(inference.long_values(emp, FEATURES), "value", ["feature"]),
        "spearman": pairs,
        "extreme_pairs": lambda: correlation.extreme_pairs(pairs()),
        "headcount": lambda: profile.group_count(emp, ["department", "salary"], "satisfaction_level"),
        "crosstab": lambda: profile.crosstab(emp, "department", "salary", ["high", "medium", "low"],
                                             "satisfaction_level", ["high_salary", "medium_salary", "low_salary"]),
        "hours_welch": lambda: inference.two_sample_ttest(emp, "average_montly_hours", "salary", "low", "high"),
        "hours_levene": lambda: inference.levene(emp, "average_montly_hours", "salary", groups=["low", "high"]),
        "metrics": lambda: classify.prediction_metrics(scored(), "left"),
        "metrics_scaled": lambda: classify.prediction_metrics(scaled_scored(), "left"),
        "confusion": lambda: classify.confusion_report(scored(), "left"),
    }
    return {name: builders[name]() for name in (sections or list(builders))}


def _long_section(table: DataFrame, name: str) -> DataFrame:
    """A section's table with one row per number: the row's texts and the column's name, and the value."""
    texts = [c for c, t in table.dtypes if t == "string"]
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
                                 for c, t in table.dtypes if t != "string"])).alias("_e")
    return table.select(F.lit(name).alias("section"), *texts, values).select(
        "section", F.concat_ws(" ", *texts, "_e.column").alias("item"), "_e.value")


def attrition_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every section of the study as one long table (section, item, value)."""
    r = attrition_study_report(spark, tables_dir)
    parts = [
        r["extreme_pairs"].select(F.lit("correlation").alias("section"),
                                  F.concat_ws(" ", "kind", "feature1", "feature2").alias("item"),
                                  F.col("abs_correlation").alias("value")),
        r["hours_welch"].select(F.lit("hours_low_vs_high").alias("section"),
                                F.explode(F.array(F.struct(F.lit("welch_t").alias("item"), F.col("statistic").alias("value")),
                                                  F.struct(F.lit("welch_p").alias("item"), F.col("p_value").alias("value"))))
                                .alias("_e")).select("section", "_e.item", "_e.value"),
        r["hours_levene"].select(F.lit("hours_low_vs_high").alias("section"),
                                 F.explode(F.array(F.struct(F.lit("levene_w").alias("item"), F.col("statistic").alias("value")),
                                                   F.struct(F.lit("levene_p").alias("item"), F.col("p_value").alias("value"))))
                                 .alias("_e")).select("section", "_e.item", "_e.value"),
        r["metrics"].select(F.lit("classifier").alias("section"), F.lit("accuracy").alias("item"),
                            F.col("accuracy").alias("value")),
        r["metrics_scaled"].select(F.lit("classifier").alias("section"), F.lit("accuracy_scaled").alias("item"),
                                   F.col("accuracy").alias("value")),
        r["confusion"].select(F.lit("classifier").alias("section"), F.lit("tp_per_fn").alias("item"),
                              F.col("tp_per_fn").alias("value")),
        r["numeric_profile"].select(F.lit("profile").alias("section"),
                                    F.concat_ws(" ", F.lit("median"), "column_name").alias("item"),
                                    F.col("median").alias("value")),
        *[_long_section(r[name], name) for name in ("null_profile", "category_frequency", "normality", "spearman",
                                                    "headcount", "crosstab")],
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


EMPLOYEE_INTAKE_SQL = """
SELECT DISTINCT employee_id, satisfaction_level, last_evaluation, number_project, average_montly_hours,
       time_spend_company, Work_accident, "left", promotion_last_5years, department, salary
FROM employees
WHERE satisfaction_level IS NOT NULL AND CAST(satisfaction_level AS VARCHAR) NOT LIKE '%nan'
  AND satisfaction_level BETWEEN 0 AND 1
  AND last_evaluation IS NOT NULL AND CAST(last_evaluation AS VARCHAR) NOT LIKE '%nan' AND last_evaluation BETWEEN 0 AND 1
  AND number_project >= 1 AND average_montly_hours BETWEEN 0 AND 744 AND time_spend_company >= 0
  AND Work_accident IN (0, 1) AND "left" IN (0, 1) AND promotion_last_5years IN (0, 1)
  AND salary IN ('low', 'medium', 'high') AND length(trim(department)) > 0
"""
