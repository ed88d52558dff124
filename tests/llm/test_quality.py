import math
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import regex
import xxhash

from stridemill.llm import quality, queries
from stridemill.llm.quality import TrainingConfig, train_classifier
from stridemill.sources.tables import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_pandas_table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

LABELS_SCHEMA = "doc_id long, quality int"


def example(no):
    """Generate synthetic prose if ``no`` is odd, or uppercase low-quality text if it is even."""
    return (
        generate_text(no, 30)
        if no % 2
        else generate_text(no, 30).upper().replace(" ", "!! ")
    )


def test_shard_training_matches_reference_ftrl_updates():
    config = TrainingConfig(feature_bits=8, n_epochs=2)
    texts = pa.array(map(example, range(12)))
    features, values, offsets = config.features(texts)
    z, n = defaultdict(float), defaultdict(float)

    def weight(i):
        denominator = (config.beta + math.sqrt(n[i])) / config.alpha + config.l2
        return (
            0
            if abs(z[i]) <= config.l1
            else -(z[i] - math.copysign(config.l1, z[i])) / denominator
        )

    for doc_id in [*range(12)] * 2:
        x = {
            features[j]: values[j] for j in range(offsets[doc_id], offsets[doc_id + 1])
        }
        error = 1 / (1 + math.exp(-sum(weight(i) * x[i] for i in x))) - doc_id % 2
        for i in x:
            g = error * x[i]
            z[i] += g - (
                math.sqrt(n[i] + g * g) - math.sqrt(n[i])
            ) / config.alpha * weight(i)
            n[i] += g * g
    fitted_weights = config.fit(texts, np.arange(12) % 2)
    assert list(fitted_weights) == pytest.approx(
        [weight(i) for i in range(config.n_features)]
    )
    assert 0 < np.count_nonzero(fitted_weights) < len(set(features))


def test_features_are_independent_of_other_texts_in_batch():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    features, values, offsets = TrainingConfig(max_gram=3).features(pa.array(texts))
    for text, start, stop in zip(texts, offsets[:-1], offsets[1:], strict=True):
        unbatched = TrainingConfig(max_gram=3).features(pa.array([text]))
        assert np.array_equal(unbatched[:2], (features[start:stop], values[start:stop]))


def test_each_distinct_word_shape_is_hashed_once(monkeypatch):
    inputs_by_seed = defaultdict(list)
    original_digest = xxhash.xxh64_intdigest

    def digest_spy(word, seed):
        inputs_by_seed[seed].append(word)
        return original_digest(word, seed)

    monkeypatch.setattr(xxhash, "xxh64_intdigest", digest_spy)
    TrainingConfig().features(pa.array(["One two three, four, été", "Five 6 78 two"]))
    assert sorted(inputs_by_seed[1]) == [b"0", b"Aa", b"a", b"a,"]


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
@pytest.mark.parametrize(
    "texts", [EDGE_CASE_TEXTS, ["a A 0 a1 aB a_ a\x00 ǅa"], ["only plain"], [""]]
)
def test_batched_hashes_match_per_word_hashes(texts, kind):
    words = [word for text in texts for word in (text or "").split()]
    shapes = words
    for pattern, symbol in quality._WORD_SHAPE_RULES:
        shapes = [regex.sub(pattern, symbol, shape) for shape in shapes]
    word_array = pa.array(words, kind)
    for hashes, expected in (
        (quality._hash_words(word_array, seed=1), words),
        (quality._hash_word_shapes(word_array), shapes),
    ):
        assert hashes.tolist() == [
            xxhash.xxh64_intdigest(text.encode(), 1) for text in expected
        ]


def test_held_out_sample_documents_meet_recall_thresholds(spark, data_dir):
    scores = queries.document_quality(spark, data_dir).toPandas()
    assert sorted(scores.doc_id) == sorted(
        read_pandas_table(data_dir, "documents").doc_id
    )
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in scores.doc_id
    ]
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.5)).all()
    )
    held_out = scores[scores.held_out].merge(read_pandas_table(data_dir, "labels"))
    recalls = (held_out.predicted == held_out.quality).groupby(held_out.quality).mean()
    assert recalls[0] >= 0.9 and recalls[1] >= 0.99


def test_held_out_labels_do_not_leak_into_training(spark, tiny_dir, tmp_path):
    labels = read_pandas_table(tiny_dir, "labels")
    is_held_out = [zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in labels.doc_id]
    labels["quality"] = np.where(is_held_out, 1 - labels.quality, labels.quality)
    labels.to_parquet(tmp_path / "labels.parquet")
    read_pandas_table(tiny_dir, "documents")[::-1].to_parquet(
        tmp_path / "documents.parquet"
    )
    baseline, retrained = (
        queries.quality_model(spark, str(folder)) for folder in (tiny_dir, tmp_path)
    )
    assert sorted(baseline.weights) == sorted(retrained.weights) != []


def test_handles_edge_case_rows_with_multiple_shards_and_capped_sample(spark):
    texts = [*map(example, range(200)), *EDGE_CASE_TEXTS]
    docs = with_conflicting_columns(
        documents(spark, texts), "quality", "score", "order"
    )
    labels = [(doc_id, doc_id % 2) for doc_id in range(202)] + [
        (0, 0),
        (None, 1),
        (203, None),
        (999, 1),
    ]
    config = TrainingConfig(max_rows=150, shard_rows=50)
    model = train_classifier(
        docs, create_local_dataframe(spark, labels, LABELS_SCHEMA), config
    )
    assert all(0 < score < 1 for (score,) in collect_sorted_tuples(docs, model.score()))

    unseen_texts = [example(301), example(301), example(302)]
    unseen_texts += [(example(i) + " ") * 9000 for i in (3, 4)]
    unseen_docs = with_conflicting_columns(
        documents(spark, unseen_texts, [1, 1, 2, None, 4]), "score"
    )
    accepted_rows = collect_sorted_tuples(
        model.accepted(unseen_docs), "doc_id", "score"
    )
    assert accepted_rows == [(1, "extra"), (1, "extra"), (None, "extra")]
    assert model.accepted(documents(spark, [])).count() == 0


def test_accepts_all_documents_when_trained_without_labels(spark):
    model = train_classifier(
        documents(spark, []), create_local_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert set(
        collect_sorted_tuples(documents(spark, EDGE_CASE_TEXTS), model.score())
    ) == {(0.5,)}
