import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from funnelmart.llm import deobfuscation, learning, queries, toxicity
from funnelmart.llm.blocks import lengths_to_offsets, unpack_binary_array
from funnelmart.runtime import create_small_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows_equal, sample_extract_path, collect_tuples

# The insults and their obfuscated spellings are synthetic test data.
INSULTS = ["idiot", "stupid", "loser"]
OBFUSCATIONS = {
    "1d10t": "idiot",
    "!d!ot": "idiot",
    "i d i o t": "idiot",
    "I.D.I.O.T.": "idiot",
    "id​iot": "idiot",
    "ｉｄｉｏｔ": "idiot",
    "stuuuupiiiid": "stupid",
    "$tup1d!!": "stupid",
    "st*pid": "stupid",
    "5 t u p 1 d": "stupid",
    "l0000ser": "loser",
    "lo-ser": "loser",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, f"{generate_text(n, 60)} a good book {INSULTS[n % 3] * (n % 4 == 0)}")
        for n in range(300)
    ]
    labels_df = create_small_df(
        spark,
        [(n, int(n % 4 == 0)) for n in range(300)] + [(1, None)],
        "doc_id long, label int",
    )
    return toxicity.train_toxicity(documents(spark, rows), labels_df)


def test_deobfuscation_restores_obfuscated_words_and_preserves_plain_words(
    spark, model
):
    plain_cases = {
        "A good book, 2015.": "a good book 2015",
        "?! ...": "",
        None: "",
        "Kato\n\nmira": "kato mira",
    }
    cases = OBFUSCATIONS | plain_cases
    restored_df = deobfuscation.restore_texts(
        documents(spark, list(enumerate(cases))), model.characters
    )
    assert_rows_equal(restored_df, list(enumerate(cases.values())))


def test_viterbi_finds_minimum_cost_path(model):
    rng = random.Random(1)
    costs = model.characters.costs
    words = [
        "".join(rng.choices("aoott1!0.*$é", k=rng.randint(1, 5))) for _ in range(150)
    ]
    for word, restored in zip(
        words, model.characters.restore(pa.array(words)).to_pylist(), strict=True
    ):
        kinds = deobfuscation._node_kinds(*unpack_binary_array(pa.array([word])))
        min_costs = {}
        for path in itertools.product(
            *(deobfuscation._byte_candidates(kind % 256, kind // 256) for kind in kinds)
        ):
            state, cost = 0, sum(arc[2] for arc in path)
            for symbol in [*(arc[1] for arc in path if arc[1] >= 0), 0]:
                state, cost = (
                    symbol and (state * 28 + symbol) % 28**3,
                    cost + costs[state, symbol],
                )
            decoded = " ".join(bytes(arc[0] for arc in path if arc[0]).decode().split())
            min_costs[decoded] = min(cost, min_costs.get(decoded, np.inf))
        assert min_costs[restored] == pytest.approx(min(min_costs.values()), abs=1e-4)


def test_restores_word_at_any_offset_in_long_character_run(model):
    # The spaced-out and dotted character runs are synthetic test data.
    texts = [" ".join("é" * n + ",idiot") for n in range(1, 70)] + [
        "book" + "." * n + ",1d10t" for n in range(1, 140)
    ]
    restored = model.characters.restore(
        pa.array([*texts, " ".join("idiot" * 40)])
    ).to_pylist()
    assert [text for text in restored if not text.endswith("idiot")] == []
    assert restored[-1].split() == ["idiot"] * 40


def test_segmented_decoding_matches_whole_word_viterbi(model):
    # The garbled words are synthetic test data.
    rng = random.Random(2)
    costs = model.characters.costs
    words = [
        "".join(rng.choices("katomirsenlddu1!0.*é語", k=rng.randint(1, 300)))
        for _ in range(200)
    ]
    data, offsets = unpack_binary_array(pa.array(words))
    decoded_bytes = np.zeros_like(data)
    deobfuscation._viterbi(
        deobfuscation._node_kinds(data, offsets),
        offsets[:-1],
        np.diff(offsets),
        costs,
        decoded_bytes,
    )
    decoded_words = [
        bytes(decoded_bytes[start:end]).replace(b"\0", b"").decode()
        for start, end in itertools.pairwise(offsets)
    ]
    assert model.characters.restore(pa.array(words)).to_pylist() == [
        " ".join(word.split()) for word in decoded_words
    ]


def test_detects_obfuscated_insults_unseen_in_training(spark, model):
    rows = [
        (n, f"{generate_text(n, 40)} {word} {generate_text(-n, 40)}")
        for n, word in enumerate([*OBFUSCATIONS, *["book"] * 30], 1000)
    ]
    scores = dict(
        collect_tuples(toxicity.score_toxicity(documents(spark, rows), model))
    )
    assert [scores[doc_id] > 0.5 for doc_id, _ in rows] == [True] * len(
        OBFUSCATIONS
    ) + [False] * 30


def test_learns_every_insult_in_large_vocabulary(spark):
    # These insults are synthetic and have no common stem.
    insults = [
        "".join(letters)
        for letters in itertools.product("cfghjpqwxz", "aeiouy", "bcdfghjklmnp")
    ]
    texts = [f"a good book {insult}" for insult in insults] * 3 + ["a good book"] * 6000
    labels_df = create_small_df(
        spark,
        [(n, int(n < 3 * len(insults))) for n in range(len(texts))],
        "doc_id long, label int",
    )
    model = toxicity.train_toxicity(documents(spark, list(enumerate(texts))), labels_df)
    assert (model.score(pa.array(insults)) > 0.5).sum() == len(insults) == 720
    assert model.score(pa.array(["a good book"]))[0] < 0.1


def test_sparse_lasso_fit_matches_dense_fit():
    rng = np.random.default_rng(1)
    features = rng.random((600, 80)) * (rng.random((600, 80)) < 0.1)
    labels = (
        rng.random(600) < learning.sigmoid(3 * features[:, :20].sum(axis=1) - 3)
    ).astype(float)
    columns, rows = np.nonzero(features.T)
    sparse_features = learning.CscMatrix(
        rows, features[rows, columns], lengths_to_offsets(np.bincount(columns))
    )
    expected = np.append(
        *learning.fit_lasso_logistic(features, labels, 0.5, 0.05, nonnegative=True)
    )
    assert np.append(
        *learning.fit_sparse_lasso_logistic(sparse_features, labels, 0.5, 0.05)
    ) == pytest.approx(expected, abs=1e-3)


def test_batch_scores_match_single_row_scores_for_edge_cases(spark, model):
    rows = [
        *EDGE_CASE_ROWS,
        (12, "1" * 3000),
        (13, "a " * 3000),
        (14, generate_text(1, 9000) + " 1d10t" * 100),
    ]
    single_row_scores = [
        (doc_id, float(model.score(pa.array([text or ""]))[0])) for doc_id, text in rows
    ]
    assert_rows_equal(
        toxicity.score_toxicity(documents(spark, rows), model), single_row_scores
    )
    assert [doc_id for doc_id, score in single_row_scores if score > 0.3] == [14]


def test_empty_input_produces_neutral_model_and_no_scores(spark):
    empty_df = documents(spark, [])
    model = toxicity.train_toxicity(
        empty_df, create_small_df(spark, [], "doc_id long, label int")
    )
    assert (
        model.score(pa.array(["idiot"])).tolist() == [0.5]
        and toxicity.score_toxicity(empty_df, model).isEmpty()
    )


def test_held_out_accuracy_on_sample_corpus(spark):
    folder = sample_extract_path("sf0.01")
    labeled_scores_df = queries.toxicity_scores(spark, folder).join(
        queries.table(spark, folder, "labels"), "doc_id"
    )
    assert (
        labeled_scores_df.filter("held_out")
        .agg(F.avg(F.expr("int(predicted = toxic)")))
        .first()[0]
        > 0.95
    )
