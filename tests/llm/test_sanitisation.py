"""Test redaction of identifiers and revealing terms. All personal data here is synthetic."""

import math
import random
import re
from collections import Counter

import pytest

from rxshelf.llm.identifiers import find_identifiers
from rxshelf.llm.sanitisation import SanitisationPolicy, sanitise
from tests.llm.support import LONG_TEXT, make_documents_df, with_conflicting_columns
from tests.support import assert_same_rows, values


def digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_card(text):
    reversed_digits = digits(text)[::-1]
    doubled = [2 * digit - 9 * (digit > 4) for digit in reversed_digits[1::2]]
    return (
        16 <= len(reversed_digits) <= 19
        and sum(reversed_digits[::2] + doubled) % 10 == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda text: 8 <= len(digits(text)) <= 15),
}


def sanitise_texts(spark, texts, **policy_kwargs):
    return sanitise(
        make_documents_df(spark, enumerate(texts)), SanitisationPolicy(**policy_kwargs)
    ).orderBy("doc_id")


def test_identifiers_match_reference_regexes():
    rng, kind_counts = random.Random(1), Counter()
    fragments = [
        *"a@.+- (é",
        "@b.c",
        "1.",
        "25.",
        "0255.",
        "256",
        "4111 1111",
        "1111-1111",
        "+1 555",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 14)))
        expected = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
        assert [mention[:3] for mention in find_identifiers(text)] == expected, text
        kind_counts.update(kind for kind, *_ in expected)
    assert len(kind_counts) == 4 and min(kind_counts.values()) > 50


@pytest.mark.parametrize("piece", ["a", "1", "a@", "@a.b ", "+1", "1."])
def test_repetitive_input_avoids_quadratic_runtime(piece):
    assert all(
        mention.kind == "ip" for mention in find_identifiers(piece * 200_000 + " @")
    )


def test_revealing_terms_match_reference_pmi_calculation(spark, either_way):
    rng = random.Random(2)
    vocabulary = [
        stem + "x" * n for stem in ("ab", "abc", "dé字", "ghi") for n in range(40)
    ]
    entities = [f"p{i}@example.com" for i in range(40)]
    frequencies = [1 / (1 + i % 40) ** 2 for i in range(len(vocabulary))]
    documents = [rng.choices(vocabulary, frequencies, k=12) for _ in range(150)]
    for words in documents[:60]:
        words[rng.randrange(12)] = rng.choice(entities)

    term_counts = Counter()
    entity_counts = Counter()
    cooccurrence_counts = Counter()
    for words in documents:
        term_counts.update(set(words))
        for entity in words:
            if "@" in entity:
                entity_counts[entity] += 1
                cooccurrence_counts.update(
                    (entity, term) for term in set(words) - {entity}
                )
    revealing_terms = {
        term
        for (entity, term), pair_count in cooccurrence_counts.items()
        if math.log(pair_count / term_counts[term] * 150 / entity_counts[entity])
        >= 0.8 * math.log(150 / entity_counts[entity])
    }
    texts = [" ".join(words) for words in documents]
    actual = sanitise_texts(spark, texts, max_disclosure=0.8, everywhere=True).collect()
    assert len(revealing_terms) > 5
    for row, text, words in zip(actual, texts, documents, strict=True):
        masked = [text[start:end] for kind, start, end in row.spans if kind == "term"]
        assert masked == [word for word in words if word in revealing_terms]


def test_generalises_terms_with_common_stems_and_redacts_others(spark):
    common_texts = ["écrire à those who write to us"] * 30
    pii_text = "Écrire: write to Thorvald Zwick, tz@example.com, to us, ZWICK"
    result_df = sanitise_texts(
        spark, [pii_text, "Écrire to 10.0.0.1", "Écrire", *common_texts]
    )
    assert values(result_df, "text") == [
        "Écrire: write to Tho* [REDACTED], [EMAIL], to us, [REDACTED]",
        "Écrire to [IP]",
        "Écrire",
        *common_texts,
    ]


def test_masks_name_far_from_its_identifier(spark):
    body = "thanks for the order " * 50
    texts = [f"Dear Zwick, {body}tz@example.com", *[f"Dear all, {body}"] * 30]
    actual = values(sanitise_texts(spark, texts), "text")
    assert actual == [f"Dear [REDACTED], {body}[EMAIL]", *texts[1:]]


def test_counts_cooccurrences_at_any_distance_and_inside_identifiers(spark):
    body = "thanks for the order " * 10
    messages = [f"{body}Zwick ", f"Zwick {body}", body]
    texts = [*(f"{message}zwick@example.com" for message in messages), *[body] * 30]
    assert values(sanitise_texts(spark, texts), "text")[:3] == [
        message.replace("Zwick", "[REDACTED]") + "[EMAIL]" for message in messages
    ]


def test_masks_every_name_in_long_contact_list(spark):
    names = " ".join(f"name{i}" for i in range(5000))
    addresses = " ".join(f"p{i}@example.com" for i in range(5000))
    actual = values(
        sanitise_texts(spark, [f"{names} {addresses}", *["filler"] * 30]), "text"
    )
    assert actual[0].split() == ["[REDACTED]"] * 5000 + ["[EMAIL]"] * 5000


def test_duplicates_count_once_and_documents_without_identifiers_are_unchanged(spark):
    texts = [
        *["once a@example.com"] * 3,
        *(f"often b@example.com {'.' * n}" for n in range(9)),
    ]
    actual = values(
        sanitise_texts(spark, [*texts, "often", *["filler"] * 200], min_texts=2), "text"
    )
    assert (actual[0], actual[3], actual[12]) == (
        "once [EMAIL]",
        "[REDACTED] [EMAIL] ",
        "often",
    )


def test_handles_edge_case_rows_and_overlapping_spans(spark, odd_documents):
    pii_df = with_conflicting_columns(
        make_documents_df(spark, [(7, f"{LONG_TEXT} +1.22.33.244")])
    )
    result_df = sanitise(odd_documents.union(pii_df))
    assert result_df.columns == odd_documents.columns
    redacted_df = result_df.where("size(spans) > 0")
    assert values(redacted_df.select("doc_id", "text", "spans.kind")) == [
        (7, f"{LONG_TEXT} [PHONE]", ["ip", "phone"])
    ]
    assert_same_rows(
        result_df.where("size(spans) = 0").drop("spans"), odd_documents.drop("spans")
    )


def test_handles_empty_input(no_documents):
    assert sanitise(no_documents).isEmpty()
