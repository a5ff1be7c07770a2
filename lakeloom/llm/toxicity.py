"""Train a toxicity classifier and use it to score or filter a corpus (see `toxicity_model`)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from lakeloom.llm.batches import split_batches
from lakeloom.llm.corpus import deduplicate_by_id, select_texts, exclude_documents
from lakeloom.llm.tasks import map_batches
from lakeloom.llm.toxicity_model import ToxicityModel, fit
from lakeloom.operators.frames import create_small_dataframe, union_all
from lakeloom.sources.scratch import materialise, scratch_scope


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = 2000,
    max_bytes: int = 3 << 20,
    n_landmarks: int = 256,
    cost: float = 1.0,
    toxic_prior: float = 0.2,
) -> ToxicityModel:
    """Train a classifier on the sentences or documents labelled 0 or 1 in `labels` (doc_id, toxic).

    The model is fitted on a deterministic sample of whole, distinct texts, capped per class at `max_texts`
    texts and `max_bytes` in total. `cost` is the SVM's penalty for margin violations (C). Scores are
    probabilities calibrated for a corpus whose toxic fraction is `toxic_prior`, regardless of the
    sample's class balance.

    Labels that are null, not 0 or 1, or have no matching document are ignored. An id with conflicting
    labels is treated as toxic. Unless both classes are present, the model classifies nothing as toxic.
    """
    labels_df = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("int")
    ).dropna()
    labels_df = (
        labels_df.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    id_hash = xxhash64("doc_id").alias("lot")
    with scratch_scope(docs.sparkSession):
        sampled_df = union_all(
            labels_df.filter(col("toxic") == label).orderBy(id_hash).limit(max_texts)
            for label in (0, 1)
        )
        examples_df = deduplicate_by_id(
            materialise(select_texts(docs).join(broadcast(sampled_df), "doc_id"))
        )
        candidates = examples_df.select(
            id_hash, "doc_id", "toxic", octet_length("text"), xxhash64("text")
        ).collect()
        remaining_bytes = [max_bytes, max_bytes]
        selected_ids = {}
        for _, doc_id, label, size, text_hash in sorted(candidates):
            if (
                size <= remaining_bytes[label]
                and selected_ids.setdefault((label, text_hash), doc_id) == doc_id
            ):
                remaining_bytes[label] -= size
        selected_df = broadcast(
            create_small_dataframe(
                docs.sparkSession, zip(selected_ids.values()), "doc_id long"
            )
        )
        sample = examples_df.join(selected_df, "doc_id").toArrow().sort_by("doc_id")
    return fit(
        sample["text"].combine_chunks(),
        np.asarray(sample["toxic"]) == 1,
        n_landmarks,
        cost,
        toxic_prior,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return (doc_id, score) for every row, with scores from 0 to 1.

    Each score depends only on the row's full text, so no shuffle is required. Null and blank texts
    score 0. Null ids and duplicate rows are scored like any other row, other columns are ignored, and
    empty input gives empty output.
    """

    def score_partition(batches):
        scorer = model.scorer()
        for batch in split_batches(batches):
            yield batch["doc_id"], scorer(batch["text"])

    return map_batches(select_texts(docs), score_partition, "doc_id long, score double")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score below `threshold`, preserving all columns.

    Rows with a null id are dropped and the rest are deduplicated by id.
    """
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs, score_toxicity(docs, model).filter(col("score") >= threshold)
    )
