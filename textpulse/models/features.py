"""Training rows, the deterministic split, labels and TF-IDF features.

The split and the folds come from hashes of the post id, never from row order or
partitioning: the same id always lands in the same split and fold, copies included, on any
cluster layout. Tokenizing and hashing are stateless; only the IDF and the label index are
fitted, and the IDF sees train rows only.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import HashingTF, IDF, IDFModel, SQLTransformer, StringIndexer, StringIndexerModel, Tokenizer, VectorSlicer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textpulse.functions import text as tx

NUM_FEATURES = 262_144
MIN_DOC_FREQ = 5

SPLIT_SEED = 2000
SPLIT_WEIGHTS = (0.70, 0.01, 0.29)
SPLIT_NAMES = ("train", "validation", "test")
SPLIT_BUCKETS = 10_000
TRAIN_BUCKETS = round(SPLIT_WEIGHTS[0] * SPLIT_BUCKETS)

FOLD_SALT = "fold"
NUM_FOLDS = 3


def complete_rows(posts: DataFrame) -> DataFrame:
    """(tweet_id, text, target) rows with both text and target present ('' text stays)."""
    return posts.select("tweet_id", "text", "target").dropna(subset=["text", "target"])


def _hash_bucket(key: Column, salt: str, buckets: int) -> Column:
    """First 8 hex digits of md5('<salt>:<key>') as an unsigned integer, modulo ``buckets``."""
    digest = F.md5(F.concat(F.lit(f"{salt}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % buckets


def split_number(id_col: str = "tweet_id", seed: int = SPLIT_SEED) -> Column:
    """The id's place among the split's buckets; the lowest ``TRAIN_BUCKETS`` are train rows."""
    return _hash_bucket(F.col(id_col), str(seed), SPLIT_BUCKETS)


def split_column(id_col: str = "tweet_id", seed: int = SPLIT_SEED, weights=SPLIT_WEIGHTS) -> Column:
    """'train' / 'validation' / 'test' from a seeded md5 bucket of the id."""
    b = split_number(id_col, seed)
    cut_train = round(weights[0] * SPLIT_BUCKETS)
    cut_val = cut_train + round(weights[1] * SPLIT_BUCKETS)
    return (
        F.when(b < cut_train, F.lit(SPLIT_NAMES[0]))
        .when(b < cut_val, F.lit(SPLIT_NAMES[1]))
        .otherwise(F.lit(SPLIT_NAMES[2]))
    )


def fold_column(id_col: str = "tweet_id", folds: int = NUM_FOLDS) -> Column:
    """Cross-validation fold 0..folds-1 from a differently salted md5 bucket of the id."""
    return _hash_bucket(F.col(id_col), FOLD_SALT, folds).cast("int")


def with_split(rows: DataFrame) -> DataFrame:
    return rows.withColumn("split", split_column())


def tokenizer(input_col: str = "text", output_col: str = "words") -> Tokenizer:
    """Lower-case and split on each single whitespace character; trailing empties dropped."""
    return Tokenizer(inputCol=input_col, outputCol=output_col)


def hashing_tf(input_col: str = "words", output_col: str = "tf", num_features: int = NUM_FEATURES) -> HashingTF:
    """Term counts in hash buckets (MurmurHash3 of the UTF-8 token, seed 42)."""
    return HashingTF(inputCol=input_col, outputCol=output_col, numFeatures=num_features)


def idf(input_col: str = "tf", output_col: str = "features", min_doc_freq: int = MIN_DOC_FREQ) -> IDF:
    """ln((docs + 1) / (df + 1)), zero for buckets in fewer than ``min_doc_freq`` documents."""
    return IDF(inputCol=input_col, outputCol=output_col, minDocFreq=min_doc_freq)


def active_slicer(idf_model: IDFModel, input_col: str = "features", output_col: str = "active") -> VectorSlicer:
    """Keep only the buckets with a non-zero IDF, i.e. those in at least ``minDocFreq`` fit rows.

    Every other bucket is zero in every TF-IDF vector, so it can never split a tree or earn a
    coefficient; dropping it leaves those models' search space unchanged while their cost stops
    growing with the full hash width. The index list comes from the fitted model on the driver
    and is bounded by the number of buckets.
    """
    active = np.flatnonzero(idf_model.idf.toArray() > 0).tolist() or [0]
    return VectorSlicer(inputCol=input_col, outputCol=output_col, indices=active)


# Label orders: by target text ascending (0 negative -> 0.0 whatever the balance), or by
# frequency, most frequent first (label 0.0 then names the majority class).
LABEL_ORDERS = ("alphabetAsc", "frequencyDesc")


def label_indexer(input_col: str = "target_text", output_col: str = "label", order: str = "alphabetAsc") -> StringIndexer:
    """Targets as text get labels 0.0, 1.0, ... in ``order``; the default makes 0 (negative) 0.0."""
    if order not in LABEL_ORDERS:
        raise ValueError(f"order must be one of {LABEL_ORDERS}")
    return StringIndexer(inputCol=input_col, outputCol=output_col, stringOrderType=order)


def index_labels(rows: DataFrame, order: str = "alphabetAsc") -> tuple[DataFrame, StringIndexerModel]:
    """Add ``label``; the fitted index maps target text to a 0-based double."""
    with_text = rows.withColumn("target_text", F.col("target").cast("string"))
    model = label_indexer(order=order).fit(with_text)
    return model.transform(with_text).drop("target_text"), model


CLEAN_TEXT_COL = "clean_text"


def text_cleaner(input_col: str = "text", output_col: str = CLEAN_TEXT_COL) -> SQLTransformer:
    """Capture cleaning as a saveable pipeline stage: links removed, letters and digits only,
    single inner spaces. Kept in the fitted pipeline, it applies the same cleaning to every
    text the model scores."""
    expr = tx.normalize_spaces_sql(tx.strip_special_chars_sql(tx.strip_urls_sql(f"`{input_col}`")))
    return SQLTransformer(statement=f"SELECT *, {expr} AS `{output_col}` FROM __THIS__")


def text_stages(clean: bool = False, num_features: int = NUM_FEATURES) -> list:
    """Stateless text stages before the IDF: (cleaner,) tokenizer, hashed counts."""
    if clean:
        return [text_cleaner(), tokenizer(input_col=CLEAN_TEXT_COL), hashing_tf(num_features=num_features)]
    return [tokenizer(), hashing_tf(num_features=num_features)]


def term_frequencies(rows: DataFrame, num_features: int = NUM_FEATURES, clean: bool = False) -> DataFrame:
    """Add ``words`` and ``tf`` (sparse bucket counts); with ``clean``, of the cleaned text."""
    for stage in text_stages(clean, num_features):
        rows = stage.transform(rows)
    return rows


def sparse_parts(vector_col: str) -> Column:
    """The ``indices`` and ``values`` of a sparse ML vector as a native struct of arrays."""
    return F.unwrap_udt(F.col(vector_col))


def exploded_vector(df: DataFrame, vector_col: str, value_name: str, keep=("tweet_id",)) -> DataFrame:
    """One row per stored entry of a sparse vector: (*keep, bucket, value)."""
    parts = df.select(*keep, sparse_parts(vector_col).alias("p"))
    pairs = parts.select(*keep, F.inline(F.arrays_zip(F.col("p.indices").alias("bucket"), F.col("p.values").alias(value_name))))
    return pairs


def probability_of_positive(prob_col: str = "probability") -> Column:
    """Probability of label 1 from an ML probability vector."""
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(F.col(prob_col))[1]
