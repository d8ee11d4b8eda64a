"""Jobs over the review-score table (``game_titles``): missingness audits,
intake validation, group summaries, and the tests that compare critic scores
between genres and platforms.

A "scored" release has a Critic_Score that is neither NULL nor NaN; repeated
records count as they are. Each job is a function of ``(spark, tables_dir)``.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkstudy.functions.pvalues import t_pvalue, verdict
from sparkstudy.operators import correlation, distributions, inference, profile
from sparkstudy.operators.ordering import present
from sparkstudy.session import materialize, run_folder
from sparkstudy.sources import export
from sparkstudy.sources.tables import read_csv, read_table

SCORE = "Critic_Score"
# A group needs more scores than this for its tests to be trusted.
ENOUGH = 30
SALES_COLUMNS = ["NA_Sales", "EU_Sales", "JP_Sales", "Other_Sales", "Global_Sales"]


def titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "game_titles")


def scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Releases with a critic score."""
    return titles(spark, tables_dir).where(present(SCORE))


# --- intake and audits ------------------------------------------------------------

SCORE_TABLE_SCHEMA = """title_id bigint, Name string, Platform string, Year_of_Release int, Genre string, Publisher string,
    NA_Sales double, EU_Sales double, JP_Sales double, Other_Sales double, Global_Sales double, Critic_Score double,
    Critic_Count int, User_Score string, User_Count int, Developer string, Rating string"""


def load_scores(spark: SparkSession, path: str) -> DataFrame:
    """The review-score table from its headed CSV export, typed, with empty cells as missing values."""
    return read_csv(spark, path, SCORE_TABLE_SCHEMA)


def intake_rules() -> list[tuple[str, object]]:
    """(rule name, condition a valid row meets), checked in order."""
    sales_ok = F.lit(True)
    for c in SALES_COLUMNS:
        sales_ok = sales_ok & F.coalesce(present(c) & (F.col(c) >= 0), F.lit(False))
    score = F.col(SCORE)
    return [
        ("platform_blank", F.coalesce(F.length(F.trim(F.col("Platform"))) > 0, F.lit(False))),
        ("critic_score_range", ~present(SCORE) | ((score >= 0) & (score <= 10))),
        ("negative_sales", sales_ok),
    ]


def validate_titles(df: DataFrame) -> DataFrame:
    """Adds ``failed_rule``: the first rule a row breaks, NULL for a valid row."""
    failed = F.lit(None).cast("string")
    for name, ok in reversed(intake_rules()):
        failed = F.when(~ok, F.lit(name)).otherwise(failed)
    return df.withColumn("failed_rule", failed)


def clean_titles(df: DataFrame) -> DataFrame:
    """Valid rows with NaN doubles as NULL and the user score typed: trimmed
    text read as a number, NULL for 'tbd', blank or any other text."""
    cols = []
    for f in df.schema.fields:
        if f.name in ("failed_rule",):
            continue
        if f.name == "User_Score":
            parsed = F.trim(F.col("User_Score")).try_cast("double")
            cols.append(F.when(present(parsed), parsed).alias("user_score"))
        elif f.dataType.simpleString() == "double":
            cols.append(F.when(~F.isnan(F.col(f.name)), F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def intake(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> dict[str, DataFrame]:
    """Validate the export, write the clean table and the quarantined rows with
    their failed rule, and return both as written. Validation is one narrow
    pass; both outputs are written from the same validated rows."""
    out = output_dir or run_folder(spark, "game-intake")
    checked = validate_titles(titles(spark, tables_dir))
    quarantine = export.write_table(checked.where(F.col("failed_rule").isNotNull()), f"{out}/quarantine")
    clean = export.write_table(clean_titles(checked.where(F.col("failed_rule").isNull())), f"{out}/clean")
    return {"clean": clean, "quarantine": quarantine}


def game_scores_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean review-score table, written and read back."""
    return intake(spark, tables_dir)["clean"]


def game_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, row count, non-missing count (NULL and NaN missing) and percent missing per column."""
    p = profile.null_profile(titles(spark, tables_dir))
    return (p.orderBy("position")
             .select("column_name", "data_type", "n_rows", "n_non_null",
                     (F.lit(100.0) * (F.col("n_rows") - F.col("n_non_null")) / F.col("n_rows")).alias("pct_missing")))


def game_nullity_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of is-missing indicators between columns that are sometimes missing."""
    return profile.nullity_correlation(titles(spark, tables_dir)).drop("pa", "pb")


# --- summaries ------------------------------------------------------------------------

def critic_score_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, mean, std, quartiles and extremes of critic scores, overall and per genre."""
    rows = scored(spark, tables_dir).select("Genre", SCORE)
    scoped = rows.select(F.explode(F.array(
        F.struct(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("genre")),
        F.when(F.col("Genre").isNotNull(), F.struct(F.lit("genre").alias("scope"), F.col("Genre").alias("genre")))
    )).alias("_s"), SCORE).where(F.col("_s").isNotNull()).select("_s.scope", "_s.genre", SCORE)
    d = profile.describe(scoped, [SCORE], keys=["scope", "genre"])
    return d.select("scope", "genre", "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def score_group_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored releases per genre and per platform, with percent, rank and whether n > 30."""
    f = profile.frequency_table(scored(spark, tables_dir), ["Genre", "Platform"])
    return f.select("column_name", "value", "n", "pct", "rank", (F.col("n") > 30).alias("enough"))


SCORE_GROUP_FREQUENCY_SQL = """
WITH s AS (SELECT * FROM game_titles WHERE Critic_Score IS NOT NULL AND CAST(Critic_Score AS VARCHAR) NOT LIKE '%nan'),
long AS (SELECT 'Genre' AS column_name, Genre AS value FROM s WHERE Genre IS NOT NULL
         UNION ALL SELECT 'Platform', Platform FROM s WHERE Platform IS NOT NULL),
c AS (SELECT column_name, value, count(*) AS n FROM long GROUP BY ALL)
SELECT column_name, value, n, round_even(100.0 * n / sum(n) OVER (PARTITION BY column_name), 3) AS pct,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS INTEGER) AS rank, n > 30 AS enough
FROM c
"""


# --- tests ------------------------------------------------------------------------------

def genre_vs_overall_ttest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-sample t-test of each genre's scores against the mean of all scored releases."""
    out = inference.one_sample_vs_mean(scored(spark, tables_dir), SCORE, "Genre", against="overall")
    return out.withColumnRenamed("Genre", "genre")


def genre_vs_rest_ttest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-sample t-test of each genre's scores against the mean of all other releases."""
    out = inference.one_sample_vs_mean(scored(spark, tables_dir), SCORE, "Genre", against="rest")
    return out.withColumnRenamed("Genre", "genre")


def genre_pooled_ttest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Student's pooled t-test, Shooter against Strategy."""
    return inference.two_sample_ttest(scored(spark, tables_dir), SCORE, "Genre", "Shooter", "Strategy",
                                      equal_var=True)


def platform_welch_ttest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Welch's t-test, PC against PS4, two-sided and both one-sided alternatives."""
    return inference.welch_alternatives(scored(spark, tables_dir), SCORE, "Platform", "PC", "PS4")


def score_levene(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median-centred Levene tests for PC/PS4, Shooter/Strategy and all genres, in one job.

    Rows are tagged with every comparison they take part in, and the grouped
    test runs once with the comparison as its segment key."""
    s = scored(spark, tables_dir).select("Platform", "Genre", SCORE)
    tagged = s.select(SCORE, F.explode(F.array_compact(F.array(
        F.when(F.col("Platform").isin("PC", "PS4"),
               F.struct(F.lit("pc_ps4").alias("comparison"), F.col("Platform").alias("grp"))),
        F.when(F.col("Genre").isin("Shooter", "Strategy"),
               F.struct(F.lit("shooter_strategy").alias("comparison"), F.col("Genre").alias("grp"))),
        F.when(F.col("Genre").isNotNull(),
               F.struct(F.lit("all_genres").alias("comparison"), F.col("Genre").alias("grp"))),
    ))).alias("_t")).select("_t.comparison", "_t.grp", SCORE)
    return inference.levene(tagged, SCORE, "grp", by=["comparison"])


def genre_tukey_hsd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tukey's HSD for all pairs of genres."""
    return inference.tukey_hsd(scored(spark, tables_dir), SCORE, "Genre")


def genre_tukey_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Simultaneous intervals per genre, flagging those disjoint from Sports."""
    return inference.tukey_intervals(scored(spark, tables_dir), SCORE, "Genre", focus="Sports").withColumnRenamed(
        "Genre", "genre")


def genre_tukey_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tukey's HSD of genres within every platform, all platforms in one job;
    genres with fewer than 2 scored rows on a platform are left out there."""
    s = scored(spark, tables_dir).where(F.col("Platform").isNotNull())
    return inference.tukey_hsd(s, SCORE, "Genre", by=["Platform"], min_group_rows=2)


def platform_pair_tests_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Welch's test for every pair of platforms within each release year.

    Moments per (year, platform) are one aggregate; the pairs come from joining
    that small table with itself on the year."""
    s = scored(spark, tables_dir).where(F.col("Platform").isNotNull() & F.col("Year_of_Release").isNotNull())
    v = F.col(SCORE)
    m = (s.groupBy(F.col("Year_of_Release").alias("year"), "Platform")
          .agg(F.count(v).alias("n"), F.avg(v).alias("mean"), F.var_samp(v).alias("var"))
          .where(F.col("n") >= 2))
    a = m.select("year", F.col("Platform").alias("group1"), F.col("n").alias("n1"), F.col("mean").alias("mean1"),
                 F.col("var").alias("v1"))
    b = m.select("year", F.col("Platform").alias("group2"), F.col("n").alias("n2"), F.col("mean").alias("mean2"),
                 F.col("var").alias("v2"))
    pairs = a.join(b, on="year").where(F.col("group1") < F.col("group2"))
    stat, dof = inference.welch_columns(*[F.col(c) for c in ("n1", "n2", "mean1", "mean2", "v1", "v2")])
    out = (pairs.withColumn("statistic", stat).withColumn("df", dof)
                .withColumn("p_value", t_pvalue(F.col("statistic"), F.col("df")))
                .withColumn("reject", verdict(F.col("p_value"))))
    return out.select("year", "group1", "group2", "n1", "n2", "mean1", "mean2", "statistic", "df", "p_value", "reject")


def score_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """|z| of every scored release within its platform (population std)."""
    return inference.group_zscore(scored(spark, tables_dir), SCORE, "Platform").select(
        "title_id", "Platform", SCORE, "z")


SCORE_ZSCORE_SQL = """
WITH s AS (SELECT * FROM game_titles
           WHERE Critic_Score IS NOT NULL AND CAST(Critic_Score AS VARCHAR) NOT LIKE '%nan' AND Platform IS NOT NULL),
g AS (SELECT Platform, avg(Critic_Score) AS mu, stddev_pop(Critic_Score) AS sd FROM s GROUP BY Platform)
SELECT s.title_id, s.Platform, s.Critic_Score, CASE WHEN g.sd > 0 THEN abs(s.Critic_Score - g.mu) / g.sd END AS z
FROM s JOIN g ON s.Platform = g.Platform
"""


def score_trim_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored releases within 3 platform standard deviations of the platform mean."""
    return inference.trim_outliers(scored(spark, tables_dir), SCORE, "Platform").select("title_id", "Platform", SCORE)


SCORE_TRIM_OUTLIERS_SQL = """
WITH s AS (SELECT * FROM game_titles
           WHERE Critic_Score IS NOT NULL AND CAST(Critic_Score AS VARCHAR) NOT LIKE '%nan' AND Platform IS NOT NULL),
g AS (SELECT Platform, avg(Critic_Score) AS mu, stddev_pop(Critic_Score) AS sd FROM s GROUP BY Platform)
SELECT s.title_id, s.Platform, s.Critic_Score
FROM s JOIN g ON s.Platform = g.Platform WHERE g.sd > 0 AND abs(s.Critic_Score - g.mu) / g.sd < 3
"""


def _by_group(rows: DataFrame) -> DataFrame:
    """Every score once for its genre and once for its platform: (group_column, group_value, score)."""
    return rows.select(SCORE, F.explode(F.array_compact(F.array(
        F.when(F.col("Genre").isNotNull(), F.struct(F.lit("Genre").alias("group_column"),
                                                     F.col("Genre").alias("group_value"))),
        F.when(F.col("Platform").isNotNull(), F.struct(F.lit("Platform").alias("group_column"),
                                                        F.col("Platform").alias("group_value"))),
    ))).alias("_g")).select("_g.group_column", "_g.group_value", SCORE)


def score_normality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shapiro-Wilk and D'Agostino-Pearson per genre and per platform, in one job."""
    return inference.normality_report(_by_group(scored(spark, tables_dir)), SCORE, ["group_column", "group_value"])


def score_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot numbers of scores per genre, whiskers at the 2.5th and 97.5th percentiles."""
    s = scored(spark, tables_dir).where(F.col("Genre").isNotNull()).select(F.col("Genre").alias("genre"), SCORE)
    b = distributions.box_stats_percentile_whiskers(s, SCORE, ["genre"], 0.025, 0.975)
    return b.select("genre", "n", F.col("p_low").alias("p2_5"), "q1", "median", "q3",
                    F.col("p_high").alias("p97_5"), "n_outliers")


SCORE_BOX_STATS_SQL = """
WITH s AS (SELECT Genre AS genre, Critic_Score AS x FROM game_titles
           WHERE Critic_Score IS NOT NULL AND CAST(Critic_Score AS VARCHAR) NOT LIKE '%nan' AND Genre IS NOT NULL),
q AS (SELECT genre, count(*) AS n, quantile_cont(x, 0.025) AS p2_5, quantile_cont(x, 0.25) AS q1,
             quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, quantile_cont(x, 0.975) AS p97_5
      FROM s GROUP BY genre)
SELECT q.genre, q.n, q.p2_5, q.q1, q.median, q.q3, q.p97_5,
       (SELECT count(*) FROM s WHERE s.genre = q.genre AND (s.x < q.p2_5 OR s.x > q.p97_5)) AS n_outliers
FROM q
"""


def score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal-width histogram of scores per platform, as many bins as distinct scores."""
    s = scored(spark, tables_dir).where(F.col("Platform").isNotNull())
    return distributions.histogram(s, SCORE, ["Platform"])


def critic_score_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per platform from mergeable quantile sketches
    (rank error about 1/accuracy); each returned value is one of the scores."""
    s = scored(spark, tables_dir).where(F.col("Platform").isNotNull())
    q = s.groupBy("Platform").agg(F.count(SCORE).alias("n"),
                                  F.percentile_approx(SCORE, [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return q.select("Platform", "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p75"))


def score_normal_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normal fit of scores per genre and its squared error against a 100-bin density histogram."""
    s = scored(spark, tables_dir).where(F.col("Genre").isNotNull()).select(F.col("Genre").alias("genre"), SCORE)
    return distributions.normal_fit(s, SCORE, ["genre"])


def user_critic_score_spearman(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank correlation of user and critic scores per platform over valid releases
    that carry both scores (ties share their mean rank), to see whether the two
    review sources agree before either is tested. rho is NULL for a platform
    with fewer than two such releases or a constant score."""
    checked = validate_titles(titles(spark, tables_dir))
    rows = clean_titles(checked.where(F.col("failed_rule").isNull()))
    pairs = correlation.spearman_pairs(rows.where(F.col("Platform").isNotNull()), [SCORE, "user_score"],
                                       keys=["Platform"])
    return pairs.where(F.col("pos1") < F.col("pos2")).select("Platform", "n", "rho")


SALES_REGIONS = ("NA", "EU", "JP", "Other")


def genre_sales_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per release year and genre: its releases, the units sold in each region
    (millions), and their share of all units sold there that year, as a fraction.

    Releases without a year are left out; a missing genre is a group of its own. A
    share is NULL where the region sold nothing that year."""
    amount = {r.lower(): F.when(present(f"{r}_Sales"), F.col(f"{r}_Sales")).otherwise(0.0) for r in SALES_REGIONS}
    dated = titles(spark, tables_dir).where(F.col("Year_of_Release").isNotNull())
    sums = dated.groupBy(F.col("Year_of_Release").alias("year"), "Genre").agg(
        F.count("*").alias("n_releases"), *[F.sum(x).alias(f"{r}_sales") for r, x in amount.items()])
    # One row per year and genre, so a year's window holds as many rows as there are genres.
    total = {r: F.sum(f"{r}_sales").over(Window.partitionBy("year")) for r in amount}
    return sums.select("*", *[F.when(t != 0, F.col(f"{r}_sales") / t).alias(f"{r}_share") for r, t in total.items()])


GENRE_SALES_SHARE_SQL = "WITH sums AS (SELECT Year_of_Release AS year, Genre, count(*) AS n_releases, " + ", ".join(
    f"sum(CASE WHEN {r}_Sales IS NULL OR isnan({r}_Sales) THEN 0.0 ELSE {r}_Sales END) AS {r.lower()}_sales"
    for r in SALES_REGIONS) + " FROM game_titles WHERE Year_of_Release IS NOT NULL GROUP BY ALL) SELECT *, " + ", ".join(
    f"{r.lower()}_sales / nullif(sum({r.lower()}_sales) OVER (PARTITION BY year), 0) AS {r.lower()}_share"
    for r in SALES_REGIONS) + " FROM sums"


def _passes(rows: DataFrame, group_col: str, group1: str, group2: str) -> DataFrame:
    """The scores of two groups tagged 'all', plus those kept by the trim tagged 'trimmed'."""
    z = inference.group_zscore(rows.where(F.col(group_col).isin(group1, group2)), SCORE, group_col, "_z")
    return z.select(group_col, SCORE, F.explode(
        F.when(F.col("_z") < 3, F.array(F.lit("all"), F.lit("trimmed"))).otherwise(F.array(F.lit("all")))
    ).alias("pass"))


def score_qq_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normal quantile plot points of PC and PS4 scores, before and after trimming."""
    return distributions.qq_points(_passes(scored(spark, tables_dir), "Platform", "PC", "PS4"), SCORE, ["pass", "Platform"])


def compare_two_groups(rows: DataFrame, group_col: str, group1: str, group2: str, alpha: float = 0.05,
                       with_normality: bool = True) -> dict[str, DataFrame]:
    """The full comparison of two groups' scores: normality per group and pass, Levene on
    the untrimmed pass to choose between the pooled and Welch tests, and that same test on
    both passes. Returns the tests, one row per pass even if a group has no scores, and,
    unless ``with_normality`` is off, the normality report (built only when asked for,
    since building it already writes its position tables)."""
    # Read by every step below: written once, so the scores are not derived again for each.
    passes = materialize(_passes(rows, group_col, group1, group2), "passes")
    lev = (inference.levene(passes.where(F.col("pass") == "all"), SCORE, group_col)
           .select(F.col("statistic").alias("levene_statistic"), F.col("p_value").alias("levene_p")))
    moments = inference.two_group_moments(passes, SCORE, group_col, group1, group2, by=["pass"])
    both = rows.sparkSession.createDataFrame([("all",), ("trimmed",)], "pass string")
    m = both.join(moments, "pass", "left").withColumns({n: F.coalesce(n, F.lit(0)).cast("long") for n in ("n1", "n2")})
    m = (m.withColumn("_one", F.lit(1))
          .join(F.broadcast(lev.withColumn("_one", F.lit(1))), on="_one").drop("_one")
          .withColumn("equal_var", F.col("levene_p") > F.lit(alpha)))
    cols = [F.col(c) for c in ("n1", "n2", "mean1", "mean2", "_v1", "_v2")]
    p_stat, p_df = inference.pooled_columns(*cols)
    w_stat, w_df = inference.welch_columns(*cols)
    eq = F.coalesce(F.col("equal_var"), F.lit(False))
    out = (m.withColumn("test", F.when(eq, F.lit("pooled")).otherwise(F.lit("welch")))
            .withColumn("statistic", F.when(eq, p_stat).otherwise(w_stat))
            .withColumn("df", F.when(eq, p_df).otherwise(w_df))
            .withColumn("p_value", t_pvalue(F.col("statistic"), F.col("df")))
            .withColumn("reject", verdict(F.col("p_value"), alpha))
            .withColumn("sizes_ok", (F.col("n1") > ENOUGH) & (F.col("n2") > ENOUGH)))
    report = {"tests": out.select("pass", F.lit(group1).alias("group1"), F.lit(group2).alias("group2"), "n1", "n2", "mean1",
                                  "mean2", "sizes_ok", "levene_statistic", "levene_p", "equal_var", "test", "statistic", "df",
                                  "p_value", "reject")}
    if with_normality:
        report["normality"] = inference.normality_report(passes, SCORE, ["pass", group_col])
    return report


def compare_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PC against PS4: size check, Levene-chosen t-test, before and after trimming outliers.

    The normality report of both groups and passes is written to the shared folder, under compare-normality."""
    report = compare_two_groups(scored(spark, tables_dir), "Platform", "PC", "PS4")
    materialize(report["normality"], "compare-normality")
    return report["tests"]


def score_study_report(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The review-score study: do critics rate sports games differently from other genres,
    PC from PS4 releases, and shooters from strategy games?

    ``audit`` counts missing values, ``sizes`` says which of the compared groups have enough
    scores, ``normality`` tests those groups, and ``comparisons`` holds every test: sports
    against all releases, against all others and against each genre; the two pairs with the
    test that fits their variances, with and without outliers."""
    rows = materialize(scored(spark, tables_dir).select("Genre", "Platform", SCORE), "scored")
    named = spark.createDataFrame([("Genre", "Sports"), ("Genre", "Shooter"), ("Genre", "Strategy"), ("Platform", "PC"), ("Platform", "PS4")],
                                  "group_column string, group_value string")
    groups = _by_group(rows).join(F.broadcast(named), ["group_column", "group_value"], "left_semi")
    n = F.coalesce("n", F.lit(0))
    sizes = named.join(groups.groupBy(*named.columns).agg(F.count("*").alias("n")), named.columns, "left").select(
        *named.columns, n.alias("n"), (n > ENOUGH).alias("enough"))

    total = rows.count()
    found = []
    for against, others in (("overall", F.lit(total)), ("rest", total - F.col("n"))):
        test = inference.one_sample_vs_mean(rows, SCORE, "Genre", against=against).where(F.col("Genre") == "Sports")
        found.append(test.select(
            F.lit("sports").alias("question"), F.lit("one_sample").alias("test"), F.lit("all").alias("pass"), F.col("Genre").alias("group1"),
            F.lit(against).alias("group2"), F.col("n").alias("n1"), others.cast("long").alias("n2"), F.col("mean").alias("mean1"),
            F.col("mu").alias("mean2"), "statistic", "p_value", "reject"))
    columns = found[0].columns
    for question, column, pair in (("platforms", "Platform", ("PC", "PS4")), ("genres", "Genre", ("Shooter", "Strategy"))):
        tests = compare_two_groups(rows, column, *pair, with_normality=False)["tests"]
        found.append(tests.withColumn("question", F.lit(question)).select(*columns))

    # One row per genre, so these joins are small.
    means = materialize(inference.group_moments(rows, SCORE, "Genre").select("Genre", "n", "mean"), "genre-means")
    first, second = (means.select(F.col("Genre").alias(f"group{i}"), F.col("n").alias(f"n{i}"), F.col("mean").alias(f"mean{i}")) for i in (1, 2))
    question = F.when((F.col("group1") == "Sports") | (F.col("group2") == "Sports"), "sports").when(
        (F.col("group1") == "Shooter") & (F.col("group2") == "Strategy"), "genres")
    pairs = inference.tukey_hsd(rows, SCORE, "Genre").withColumn("question", question).where(F.col("question").isNotNull())
    found.append(pairs.join(first, "group1").join(second, "group2").select(
        "question", F.lit("tukey").alias("test"), F.lit("all").alias("pass"), "group1", "group2", "n1", "n2", "mean1", "mean2",
        F.lit(None).cast("double").alias("statistic"), F.col("p_adj").alias("p_value"), "reject"))
    comparisons = reduce(DataFrame.unionByName, found).withColumn("p_value", F.round("p_value", 6))
    return {"audit": profile.null_profile(titles(spark, tables_dir)), "sizes": sizes,
            "normality": inference.normality_report(groups, SCORE, named.columns), "comparisons": comparisons}


def score_study(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every part of the review-score study, written to a folder each; returns the comparisons."""
    out = output_dir or run_folder(spark, "score-study")
    parts = score_study_report(spark, tables_dir)
    return {name: export.write_table(part, f"{out}/{name}") for name, part in parts.items()}["comparisons"]


def score_adjusted_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score of every genre with platforms held equal, and of every platform with genres held equal.

    A score is taken as a genre's part plus a platform's part, fitted by least squares. The
    fit needs only the count and sum of each pair of genre and platform, so those few rows are
    all that leaves the executors. Genres and platforms that no chain of releases links to the
    others are fitted apart."""
    rows = scored(spark, tables_dir).where(F.col("Genre").isNotNull() & F.col("Platform").isNotNull())
    cells = rows.groupBy("Genre", "Platform").agg(F.count("*").alias("n"), F.sum(SCORE).alias("total")).orderBy("Genre", "Platform").toPandas()
    return spark.createDataFrame(additive_means(cells, ["Genre", "Platform"]), "factor string, value string, n long, mean double, adjusted_mean double")


def additive_means(cells: pd.DataFrame, factors: list[str]) -> list[tuple]:
    """(factor, value, n, mean, adjusted mean) from the ``n`` and ``total`` of every pair of two factors' values."""
    part = pd.Series(range(len(cells)))
    while True:
        linked = part
        for f in factors:
            linked = linked.groupby(cells[f]).transform("min")
        if linked.equals(part):
            break
        part = linked
    found = []
    for _, own in cells.groupby(part):
        codes = [own[f].astype("category").cat for f in factors]
        design = np.hstack([np.eye(len(c.categories))[c.codes] for c in codes])
        weight, n = np.sqrt(own["n"].to_numpy(float)), own["n"].to_numpy()
        effects = np.linalg.lstsq(design * weight[:, None], own["total"] / own["n"] * weight, rcond=None)[0]
        first, second = np.split(effects, [len(codes[0].categories)])
        average = [np.average(e[c.codes], weights=n) for e, c in zip((first, second), codes)]
        for f, c, adjusted in zip(factors, codes, (first + average[1], second + average[0])):
            sums = own.groupby(f)[["n", "total"]].sum().loc[list(c.categories)]
            found += [(f, v, int(k), float(t / k), float(a)) for v, k, t, a in zip(c.categories, sums["n"], sums["total"], adjusted)]
    return found


GAME_NULL_PROFILE_COLUMNS = [
    ("title_id", "bigint"), ("Name", "string"), ("Platform", "string"), ("Year_of_Release", "int"),
    ("Genre", "string"), ("Publisher", "string"), ("NA_Sales", "double"), ("EU_Sales", "double"),
    ("JP_Sales", "double"), ("Other_Sales", "double"), ("Global_Sales", "double"), ("Critic_Score", "double"),
    ("Critic_Count", "int"), ("User_Score", "string"), ("User_Count", "int"), ("Developer", "string"),
    ("Rating", "string")]

GAME_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, '{t}' AS data_type, count(*) AS n_rows,
       count("{c}") FILTER (WHERE {'CAST("' + c + '" AS VARCHAR) NOT LIKE' + " '%nan'" if t == 'double' else 'true'}) AS n_non_null,
       100.0 * (count(*) - count("{c}") FILTER (WHERE {'CAST("' + c + '" AS VARCHAR) NOT LIKE' + " '%nan'" if t == 'double' else 'true'})) / count(*) AS pct_missing
FROM game_titles""" for c, t in GAME_NULL_PROFILE_COLUMNS)

CRITIC_SCORE_DESCRIBE_SQL = """
WITH s AS (SELECT Genre, Critic_Score AS x FROM game_titles
           WHERE Critic_Score IS NOT NULL AND CAST(Critic_Score AS VARCHAR) NOT LIKE '%nan')
SELECT 'all' AS scope, CAST(NULL AS VARCHAR) AS genre, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std,
       min(x) AS min, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       max(x) AS max FROM s
UNION ALL
SELECT 'genre', Genre, count(x), avg(x), stddev_samp(x), min(x), quantile_cont(x, 0.25), quantile_cont(x, 0.5),
       quantile_cont(x, 0.75), max(x) FROM s WHERE Genre IS NOT NULL GROUP BY Genre
"""
