"""Tests for SimHash and substring deduplication, checked against brute-force all-pairs comparison."""

import random
import re

import numpy as np
import pytest
import xxhash

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, write_corpus
from tests.llm.groups import reference_component_labels
from tradewind.llm.components import label_components
from tradewind.llm.gray_index import find_hamming_edges
from tradewind.llm.paragraph_minhash import tune_bands
from tradewind.llm.queries import simhash_near_duplicates, texts_without_repeats
from tradewind.llm.simhash import drop_near_duplicates
from tradewind.llm.substring_dedup import deduplicate_substrings
from tradewind.session import materialize


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_adjacency_matrix(fingerprints, max_distance):
    codes = np.array(fingerprints, np.uint64)
    return np.bitwise_count(codes[:, None] ^ codes) <= max_distance


def replace_words(text, *positions):
    return " ".join(
        f"edit{position}" if position in positions else word
        for position, word in enumerate(text.split())
    )


def test_simhash_groups_match_brute_force(spark, tmp_path, like_a_cluster):
    base_text = generate_text(1, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 40_000),
        *[base_text.upper()] * 30,
        *(replace_words(base_text, n, 2 * n) for n in range(60)),
    ]
    rows = [*enumerate(texts), (len(texts) - 1, texts[-1])]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    labels = reference_component_labels(hamming_adjacency_matrix(fingerprints, 2))
    assert len(set(labels)) < len(set(fingerprints))
    expected = [
        (doc_id, f"{code:016x}", rows[label][0])
        for (doc_id, _), code, label in zip(rows, fingerprints, labels)
    ]
    assert (
        collect_sorted_rows(
            simhash_near_duplicates(
                spark, write_corpus(tmp_path, [*rows, (None, base_text)])
            )
        )
        == expected
    )


@pytest.mark.parametrize(("distance", "page_rows"), [(2, 7), (4, 300)])
def test_hamming_index_preserves_connectivity_across_pages_and_levels(
    spark, like_a_cluster, distance, page_rows
):
    rng = random.Random(distance)
    codes = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(300))]
    for _ in range(900):
        clustered_code = codes[2] ^ rng.getrandbits(12)
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
        )
        codes.append(rng.choice([clustered_code, rng.choice(codes) ^ flip_mask]))
    codes = np.unique(np.array(codes, np.uint64).view(np.int64))

    fingerprints_df = spark.createDataFrame(
        [(int(code),) for code in codes], "fingerprint bigint"
    )
    edges = np.searchsorted(
        codes,
        find_hamming_edges(
            fingerprints_df, distance, materialize, page_rows, fanout_bits=4
        ).collect(),
    )
    adjacency = np.zeros((len(codes), len(codes)), bool)
    adjacency[edges[:, 0], edges[:, 1]] = True
    expected = reference_component_labels(
        hamming_adjacency_matrix(codes.view(np.uint64), distance)
    )
    assert np.array_equal(reference_component_labels(adjacency | adjacency.T), expected)


def test_label_components_contracts_graph_too_large_for_one_task(spark):
    edges = [(node, node + 2) for node in range(300)]
    labels = label_components(
        spark.createDataFrame(edges, "node bigint, neighbor bigint"), task_links=40
    ).collect()
    assert (
        len(labels) == 302
        and len({(node % 2, component) for node, component in labels}) == 2
    )
    assert len({component for _, component in labels}) == 2


def test_near_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (2, "a b c"),
        (1, "A  b\nc"),
        (1, "A  b\nc"),
        (3, "other"),
        (4, None),
        (5, ""),
        (None, "x"),
    ]
    docs_df = documents(spark, rows)
    assert collect_sorted_rows(drop_near_duplicates(docs_df)) == collect_sorted_rows(
        docs_df.filter("doc_id IN (1, 3, 4)").distinct()
    )


def reference_substring_dedup(rows):
    """Yield ``(doc_id, remaining words, removed word count)`` for each row.

    Removes passages seen in an earlier document, and paragraphs transitively similar to one in an earlier document.
    """
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    paragraphs, first_doc_by_ngram = [], {}
    for row_index, (doc_id, text) in enumerate(texts):
        words, start = text.lower().split(), 0
        for position in range(len(words) - 49):
            first_doc_by_ngram.setdefault(
                tuple(words[position : position + 50]), doc_id
            )
        for line in map(bytes.split, text.lower().split(b"\n")):
            if len(line) >= 50:
                paragraphs.append(
                    (
                        row_index,
                        range(start, start + len(line)),
                        set(zip(*(line[n:] for n in range(5)))),
                    )
                )
            start += len(line)
    adjacency = np.array(
        [
            [len(a & b) / len(a | b) >= 0.8 for *_, a in paragraphs]
            for *_, b in paragraphs
        ]
    )
    canonical_ids = [
        rows[paragraphs[label][0]][0] for label in reference_component_labels(adjacency)
    ]
    for row_index, (doc_id, text) in enumerate(texts):
        words = text.lower().split()
        spans = [
            range(n, n + 50)
            for n in range(len(words) - 49)
            if first_doc_by_ngram[tuple(words[n : n + 50])] < doc_id
        ]
        spans += [
            span
            for (paragraph_row, span, _), canonical_id in zip(paragraphs, canonical_ids)
            if paragraph_row == row_index and canonical_id < doc_id
        ]
        removed = set().union(*spans)
        yield doc_id, [
            word
            for position, word in enumerate(text.split())
            if position not in removed
        ], len(removed)


def test_substring_dedup_matches_brute_force(spark, tmp_path, like_a_cluster):
    passage = generate_text(1, 50)
    paragraph = generate_text(2, 140)
    rng = random.Random(0)
    short_passage = passage.rsplit(" ", 1)[0]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(n, n % 30)} own{n} {passage} own{n} {generate_text(-n - 1000, 9)}"
            for n in range(100, 180)
        ),
        f"{generate_text(3, 30_000)} start {passage.upper().replace(' ', chr(10), 7)}",
        f"before {short_passage} after",
        *(
            replace_words(paragraph, *rng.sample(range(10, 140, 30), rng.randint(1, 4)))
            for _ in range(60)
        ),
        *[generate_text(4, 49)] * 2,
        f"{generate_text(5, 60)}\n{generate_text(5, 60)}",
        *["again " * 70, "first " + "again " * 55],
    ]
    rows = [
        *enumerate(texts),
        (len(texts) - 1, texts[-1]),
        (len(texts) - 1, generate_text(6, 80)),
    ]
    deduped_rows = texts_without_repeats(
        spark, write_corpus(tmp_path, [*rows, (None, passage)])
    ).collect()
    actual = [
        (row.doc_id, (row.text or "").encode().split(), row.removed_words)
        for row in deduped_rows
    ]
    assert sorted(actual) == sorted(reference_substring_dedup(rows))
    assert {row[:2] for row in deduped_rows if not row.removed_words} <= set(rows)


def test_substring_dedup_preserves_layout_and_drops_emptied_documents(spark):
    passage = generate_text(1, 55)
    paragraph = generate_text(2, 95)
    original = f"{generate_text(3, 40)} {passage}\n{paragraph}"
    texts = [
        original,
        f"Ä {passage}  z",
        f"a\n{replace_words(paragraph, 47)}\nz\n",
        f" {passage} ",
        None,
        "",
    ]
    docs_df = documents(spark, enumerate(texts))
    deduped_df = deduplicate_substrings(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [
        (0, texts[0], len(texts[0])),
        (1, "Ä z", 3),
        (2, "a\nz\n", 4),
        (4, None, 0),
        (5, "", 0),
    ]
    assert collect_sorted_rows(
        deduped_df.select("doc_id", "text", "n_chars", "spans")
    ) == [(*row, "own spans") for row in expected]


def test_substring_dedup_removes_line_wrapped_near_duplicates(spark):
    def wrap_text(text, words_per_line):
        words = text.split()
        return "\n".join(
            " ".join(words[start : start + words_per_line])
            for start in range(0, len(words), words_per_line)
        )

    # The texts and the edit are synthetic. The edit is placed so that no 50-word span matches exactly.
    original = generate_text(1, 96)
    unique_text = generate_text(2, 60)
    short_text = wrap_text(generate_text(3, 49), 10)
    edited = replace_words(original, 48)
    texts = [
        wrap_text(original, 24),
        short_text,
        short_text,
        wrap_text(edited, 24),
        f"{unique_text}\n\n{wrap_text(edited, 3)}",
        edited,
    ]
    deduped_df = deduplicate_substrings(documents(spark, enumerate(texts)))
    assert collect_sorted_rows(deduped_df.select("doc_id", "text")) == [
        (0, texts[0]),
        (1, short_text),
        (2, short_text),
        (4, unique_text),
    ]


def test_tune_bands_maximizes_selectivity_at_target_recall():
    banding = tune_bands(threshold=0.8, recall=0.999, max_hashes=64)
    assert (banding.bands, banding.rows) == (14, 4) and banding.recall(0.2) < 0.03
    with pytest.raises(ValueError, match="cannot reach"):
        tune_bands(threshold=0.1, recall=0.999, max_hashes=8)
