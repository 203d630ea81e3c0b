"""Standalone preprocessing steps, fitted on the training year and applied to train and test."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    try_divide,
    when,
)

from cartilha.domain import LABEL, LITERACY_SPEC, STUDENT, TEST_YEAR, TRAIN_YEAR, YEAR
from cartilha.functions.numbers import total
from cartilha.models.encoding import Encoding, indicator_table
from cartilha.operators.joins import Lookup
from cartilha.operators.reshape import melt, total_class_count
from cartilha.plans.assemble.features import (
    FeatureBuilder,
    Features,
    in_year,
    read_assessed_pupils,
)
from cartilha.registry import job
from cartilha.session import create_local_df
from cartilha.sources.tables import Sources
from cartilha.sources.workspace import Workspace


def _fit_encoding(
    features: Features, scaled: bool, categorical: tuple[str, ...] = ()
) -> Encoding:
    train_counts = in_year(features.tallies, TRAIN_YEAR)
    return Encoding.learn(
        train_counts, LITERACY_SPEC.numeric, categorical, scaled, total_class_count()
    )


def _encode_numeric_features(df: DataFrame, encoding: Encoding) -> DataFrame:
    """Encode numeric features for the train and test years, dropping those with no median."""
    unfitted_cols = [
        name for name in LITERACY_SPEC.numeric if name not in encoding.medians
    ]
    encoded_cols = {name: encoding.number(name) for name in encoding.medians}
    return (
        in_year(df, TRAIN_YEAR, TEST_YEAR)
        .withColumns(encoded_cols)
        .drop(*unfitted_cols)
    )


def _compute_yearly_stats(features: Features) -> DataFrame:
    """Compute the per-feature aggregates needed to report the effect of imputation and scaling."""
    counts_df = features.tallies.withColumn("rows", total_class_count())
    is_train = col(YEAR) == TRAIN_YEAR
    is_test = col(YEAR) == TEST_YEAR
    value, is_null = col("value"), isnull("value")
    return (
        melt(counts_df, LITERACY_SPEC.numeric, keep=[YEAR, "rows"])
        .groupBy("feature")
        .agg(
            total("rows", where=is_train & is_null).alias("train_gaps"),
            total("rows", where=is_test & is_null).alias("test_gaps"),
            total("rows", where=is_test).alias("test_rows"),
            total(col("rows") * value, where=is_test).alias("test_sum"),
            F.min(when(is_test, value)).alias("test_least"),
            F.max(when(is_test, value)).alias("test_greatest"),
        )
    )


def _imputed_test_mean() -> Column:
    return try_divide(col("test_sum") + col("test_gaps") * col("median"), "test_rows")


@job
def median_imputation(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Impute numeric nulls with the training year's exact medians and report the effect."""
    builder = FeatureBuilder(Sources(spark, source))
    features = builder.features()
    encoding = _fit_encoding(features, scaled=False)
    imputed_df = _encode_numeric_features(builder.table(), encoding)
    Workspace(spark, output_dir).write_table("imputed_features", imputed_df)

    medians = [(name, encoding.medians.get(name)) for name in LITERACY_SPEC.numeric]
    has_median = isnotnull("median")
    return (
        create_local_df(spark, medians, "feature string, median double")
        .join(_compute_yearly_stats(features), "feature", "left")
        .select(
            "feature",
            has_median.alias("kept"),
            "median",
            when(has_median, col("train_gaps")).otherwise(0).alias("train_filled"),
            when(has_median, col("test_gaps")).otherwise(0).alias("test_filled"),
            _imputed_test_mean().alias("test_mean"),
        )
    )


@job
def standard_scaling(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Standardise numeric features with training statistics and summarise the scaled test year."""
    builder = FeatureBuilder(Sources(spark, source))
    features = builder.features()
    encoding = _fit_encoding(features, scaled=True)
    scaled_df = _encode_numeric_features(builder.table(), encoding)
    Workspace(spark, output_dir).write_table("scaled_features", scaled_df)

    fitted_params = [
        (name, median, *encoding.scaling[name])
        for name, median in encoding.medians.items()
    ]
    fill_value = when(col("test_gaps") > 0, col("median"))
    unscaled_stats = {
        "test_min": least("test_least", fill_value),
        "test_mean": _imputed_test_mean(),
        "test_max": greatest("test_greatest", fill_value),
    }
    return (
        create_local_df(
            spark,
            fitted_params,
            "feature string, median double, center double, scale double",
        )
        .join(_compute_yearly_stats(features), "feature")
        .select(
            "feature",
            "center",
            "scale",
            *(
                ((x - col("center")) / col("scale")).alias(name)
                for name, x in unscaled_stats.items()
            ),
        )
    )


@job
def one_hot_encoding(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Assign one-hot indices for network, region and state, and write the indicator names."""
    pupils = read_assessed_pupils(spark, source)
    train_categories = (
        in_year(pupils, TRAIN_YEAR).select(*LITERACY_SPEC.categorical).distinct()
    )
    indexed_categories = indicator_table(train_categories, LITERACY_SPEC.categorical)
    indicators = Workspace(spark, output_dir).write_table(
        "indicator_names", indexed_categories
    )

    encoded_df = in_year(pupils, TRAIN_YEAR, TEST_YEAR).select(
        STUDENT, YEAR, *LITERACY_SPEC.categorical
    )
    for name in LITERACY_SPEC.categorical:
        index_lookup = indicators.filter(col("feature") == name).select(
            "value", "index"
        )
        encoded_df = (
            Lookup(index_lookup.toDF(name, f"{name}_index"), [name])
            .attach(encoded_df)
            .drop(name)
        )
    return encoded_df.withColumn("width", lit(indicators.count()))


@job
def design_matrix(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Assemble imputed, scaled and one-hot encoded feature vectors, and write the feature names."""
    features = Features.from_sources(Sources(spark, source)).in_year(
        TRAIN_YEAR, TEST_YEAR
    )
    encoding = _fit_encoding(
        features, scaled=True, categorical=LITERACY_SPEC.categorical
    )
    Workspace(spark, output_dir).write_json("design_names", {"names": encoding.names})
    encoded_df = features.hand_down(encoding.encode(features.tallies, "features"))
    return encoded_df.select(STUDENT, YEAR, LABEL, "features")
