"""Income band imputation from purchase history, so that households without demographics can be targeted."""

from __future__ import annotations

from collections import Counter

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    lit,
    map_from_entries,
    pmod,
    size,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from tillmart.frames import map_concurrently, create_literal_df, union_by_name
from tillmart.functions.households import INCOME_BANDS
from tillmart.model.star import StarModel
from tillmart.operators.joins import Lookup, lookup_join, star_join
from tillmart.operators.ranking import with_position
from tillmart.prediction.features import dense_array, log_size
from tillmart.scratch import materialize

_SHARE_COLUMNS = ("department", "brand")
_NUM_HABIT_FEATURES = 4
_PRIOR_WEIGHT = 1e-6


def impute_income_bands(
    model: StarModel, num_folds: int = 5, penalty: float = 0.05
) -> DataFrame:
    """Return ``known_band``, ``predicted_band`` and prediction ``confidence`` for each household with purchases.

    Households are hashed into folds by key, and each fold is scored by a multinomial logistic regression trained on
    the others. All predictions are out-of-fold, so labelled households can measure accuracy without label leakage.
    """
    bands = list(INCOME_BANDS)
    examples_df = materialize(
        model.describe(purchase_features(model), "income_band").withColumns(
            {
                "fold": pmod(xxhash64("household_key"), lit(num_folds)),
                "label": array_position(lit(bands), col("income_band")).cast("int") - 1,
            }
        ),
        "income-examples",
    )
    labelled_df = examples_df.filter(col("label") >= 0)
    fold_label_counts = (
        labelled_df.groupBy("fold", "label")
        .agg(count("*").alias("households"))
        .collect()
    )
    (num_features,) = examples_df.select(size("inputs")).first() or (
        _NUM_HABIT_FEATURES,
    )
    # Add one near-zero-weight example per class so the fit is defined even if a band has no labelled households.
    prior_df = create_literal_df(
        examples_df.sparkSession,
        [(label, _PRIOR_WEIGHT, [0.0] * num_features) for label in range(len(bands))],
        "label int, weight double, inputs array<double>",
    )
    regression = LogisticRegression(
        family="multinomial", regParam=penalty, weightCol="weight"
    )

    def predict_fold(fold: int) -> DataFrame:
        class_counts = Counter()
        for row in fold_label_counts:
            class_counts[row.label] += row.households if row.fold != fold else 0
        class_weight = lit(
            [1 / max(class_counts[label], 1) for label in range(len(bands))]
        )[col("label")]
        train_df = union_by_name(
            [
                labelled_df.filter(col("fold") != fold).withColumn(
                    "weight", class_weight
                ),
                prior_df,
            ]
        )
        held_out_df = examples_df.filter(col("fold") == fold)
        return regression.fit(_with_feature_vector(train_df)).transform(
            _with_feature_vector(held_out_df)
        )

    return union_by_name(
        map_concurrently(examples_df.sparkSession, predict_fold, range(num_folds))
    ).select(
        "household_key",
        col("income_band").alias("known_band"),
        lit(bands)[col("prediction").cast("int")].alias("predicted_band"),
        array_max(vector_to_array("probability")).alias("confidence"),
    )


def purchase_features(model: StarModel) -> DataFrame:
    """Build each household's ``inputs``: price and discount features, then sales line shares by department and brand.

    Each department and brand has its own share feature. The first share is reserved for uncatalogued products.
    """
    product_slots_df, slot_count = _index_share_features(model.products)
    shelf_price = try_divide(
        (col("sales_value") - col("retail_disc")).cast("double"), "quantity"
    )
    measures = {
        "lines": lit(1),
        "price": log_size(shelf_price),
        "value": log_size(col("sales_value")),
        "discounted": (col("retail_disc") < 0).cast("int"),
    }
    slots = [coalesce(name, lit(0)) for name in _SHARE_COLUMNS]
    sums = [F.sum(name).alias(name) for name in measures]
    # Each line explodes into two feature slots. This doubles every sum, so the ratios are unaffected.
    households_df = (
        lookup_join(
            model.sales, product_slots_df, "product_id", "left", model.hot_sales_keys
        )
        .withColumns(measures)
        .withColumn("slot", explode(array(*slots)))
        .groupBy("household_key", "slot")
        .agg(*sums)
        .groupBy("household_key")
        .agg(
            *sums,
            map_from_entries(collect_list(struct("slot", "lines"))).alias("by_slot"),
        )
    )

    def per_line(value: Column) -> Column:
        return value / col("lines")

    habits = array(
        log_size(col("lines")),
        *[per_line(col(name)) for name in ("price", "value", "discounted")],
    )
    shares = transform(dense_array(col("by_slot"), slot_count), per_line)
    return households_df.select("household_key", concat(habits, shares).alias("inputs"))


def _index_share_features(products_df: DataFrame) -> tuple[DataFrame, int]:
    """Encode departments and brands in one shared 1-based index; return the encoded products and max index + 1."""
    prefixed_df = products_df.select(
        "product_id",
        *[concat_ws("=", lit(name), name).alias(name) for name in _SHARE_COLUMNS],
    )
    values_df = prefixed_df.select(
        explode(array(*_SHARE_COLUMNS)).alias("value")
    ).distinct()
    index_df = materialize(
        with_position(values_df, ["value"]).select(
            "value", col("position").cast("int")
        ),
        "shares",
    )
    joined_df = star_join(
        prefixed_df,
        *[Lookup(index_df.toDF(name, f"{name}_slot"), name) for name in _SHARE_COLUMNS],
    )
    product_slots_df = joined_df.select(
        "product_id", *[col(f"{name}_slot").alias(name) for name in _SHARE_COLUMNS]
    )
    return materialize(product_slots_df, "share-slots"), index_df.count() + 1


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("inputs"))
