import math
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    collect_sorted_by_id,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import create_df, get_sample_data_dir
from tillhouse.llm import queries
from tillhouse.llm.languages import identify_languages, train_languages

EXAMPLES = [
    (
        "en",
        "The weather is fine, and the children are playing in the garden with their friends.",
    ),
    ("en", "This is where they went when it was over."),
    (
        "de",
        "Das Wetter ist schön, und die Kinder spielen mit ihren Freunden im Garten.",
    ),
    ("ru", "Погода хорошая, и дети играют в саду со своими друзьями."),
    (None, "Nobody knows this one."),
    ("xx", None),
    ("yy", "12345"),
]


def train(spark, examples):
    return train_languages(
        with_conflicting_columns(create_df(spark, examples, "lang string, text string"))
    )


def build_trigram_profile(texts):
    """Compute a unit-length reference profile by summing a weighted dense vector for each character trigram."""

    def encode_char(char, rotation):
        return np.roll(
            1 - 2 * (np.random.PCG64(ord(char)).random_raw(2048) >> 63).astype(int),
            rotation,
        )

    cleaned_texts = (re.sub(r"[\W\d_]+", " ", f" {text.lower()} ") for text in texts)
    counts = Counter(
        cleaned[i : i + 3] for cleaned in cleaned_texts for i in range(len(cleaned) - 2)
    )
    profile = sum(
        round(4 * math.sqrt(n))
        * encode_char(a, 2)
        * encode_char(b, 1)
        * encode_char(c, 0)
        for (a, b, c), n in counts.items()
    )
    return profile / np.linalg.norm(profile)


@pytest.fixture(scope="module")
def model(spark):
    return train(spark, EXAMPLES)


def test_matches_reference_trigram_profiles(spark, model):
    prototypes = np.array(
        [
            build_trigram_profile(text for lang, text in EXAMPLES if lang == code)
            for code in ("de", "en", "ru")
        ]
    )
    assert model.languages == ["de", "en", "ru"] and np.allclose(
        model.prototypes, prototypes
    )
    texts = [
        "They were there.",
        "DIE FREUNDE SIND SCHÖN",
        "...дети в саду 42",
        "the " * 800_000,
    ]
    rows = collect_sorted_by_id(identify_languages(documents(spark, texts), model))
    assert [row.language for row in rows] == ["en", "de", "ru", "en"]
    assert [row.score for row in rows] == pytest.approx(
        [max(prototypes @ build_trigram_profile([text])) for text in texts]
    )


def test_texts_without_letters_are_undetermined(spark, model):
    rows = collect_sorted_by_id(
        identify_languages(
            documents(spark, [None, "", " ", "12 ½ 😀!", "́", "a", "数"]), model
        )
    )
    assert [row[1:] for row in rows[:5]] == [("und", 0)] * 5
    assert all(
        row.language in model.languages and 0 <= row.score <= 1 for row in rows[5:]
    )


def test_handles_ties_duplicate_rows_and_empty_tables(spark, model):
    docs = documents(spark, ["same words"])
    tied_model = train(spark, [("b", "same words"), ("a", "same words")])
    assert [
        row[1:] for row in identify_languages(docs.union(docs), tied_model).collect()
    ] == [("a", 1)] * 2
    assert identify_languages(docs, train(spark, [])).first()[1:] == ("und", 0)
    assert identify_languages(docs.limit(0), model).count() == 0


def test_held_out_accuracy(spark):
    rows = collect_sorted_by_id(
        queries.document_languages(spark, get_sample_data_dir("sf0.01"))
    )
    pairs = zip(rows, read_sample_rows("sf0.01", "documents"), strict=True)
    assert (
        np.mean([row.lang_pred == doc["lang"] for row, doc in pairs if row.held_out])
        > 0.97
    )
