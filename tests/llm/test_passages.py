import random
from itertools import groupby

from optionbook.llm import frames, queries
from optionbook.llm.passages import remove_repeated_passages
from tests.llm.brute_force import find_cluster_representatives
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    write_corpus,
    documents,
    numbered,
    make_edge_case_rows,
    sort_rows,
    prose,
    replace_word,
    split_words,
)
from tests.support import collect_rows


def brute_force_dedup_passages(texts, min_words):
    removed, seen, paragraphs = set(), set(), []
    for doc_id, text in enumerate(texts):
        words, start = split_words(text, lower=True), 0
        for offset in range(len(words) - min_words + 1):
            if (window := tuple(words[offset : offset + min_words])) in seen:
                removed.update(
                    (doc_id, pos) for pos in range(offset, offset + min_words)
                )
            seen.add(window)
        for line in text.split("\n"):
            n_words = len(split_words(line))
            if n_words:
                paragraphs.append(
                    (line, [(doc_id, pos) for pos in range(start, start + n_words)])
                )
            start += n_words
    representatives = find_cluster_representatives([line for line, _ in paragraphs], 5)
    for (_, is_duplicate), run in groupby(
        range(len(paragraphs)),
        lambda n: (paragraphs[n][1][0][0], representatives[n] != n),
    ):
        positions = [pos for index in run for pos in paragraphs[index][1]]
        removed.update(
            positions if is_duplicate and len(positions) >= min_words else []
        )
    return [
        [w for pos, w in enumerate(split_words(text)) if (n, pos) not in removed]
        for n, text in enumerate(texts)
    ]


def test_passage_dedup_matches_brute_force_with_saturated_filter(spark, monkeypatch):
    monkeypatch.setattr(frames, "FILTER_WORDS", 4)
    rng = random.Random(7)
    pool = prose(900, "pool").split()

    def make_fragment():
        start = rng.randrange(len(pool))
        size = rng.randint(3, 70)
        shared = " ".join(pool[start : start + size])
        edited = replace_word(prose(80, rng.randrange(4)), rng.randrange(80), "edited")
        return rng.choice(
            [shared, shared.title(), edited, prose(size, rng.random()), "la " * size]
        )

    texts = [
        "".join(make_fragment() + rng.choice([" ", "\n", " \t"]) for _ in range(4))
        for _ in range(40)
    ]
    deduped_df = remove_repeated_passages(
        documents(spark, numbered(texts)), min_words=20
    ).orderBy("doc_id")
    assert [
        split_words(row.text) for row in deduped_df.collect()
    ] == brute_force_dedup_passages(texts, 20)


def test_job_matches_brute_force(spark, tmp_path):
    rng = random.Random(8)
    pool = prose(600, "pool").split()
    excerpts = (
        " ".join(pool[start : start + rng.randint(30, 110)])
        for start in rng.sample(range(500), 12)
    )
    texts = [
        f"{prose(9, n)} {text}\n{replace_word(prose(120, 'same'), n, 'edited')}"
        for n, text in enumerate(excerpts)
    ]
    deduped_df = queries.texts_without_repeated_passages(
        spark, write_corpus(spark, tmp_path, numbered(texts))
    )
    assert [
        split_words(row.text) for row in deduped_df.orderBy("doc_id").collect()
    ] == brute_force_dedup_passages(texts, 50)


def test_removes_near_and_embedded_duplicates_and_preserves_other_rows(
    spark, either_join_route
):
    paragraph = prose(90, "paragraph")
    passage = prose(50, "passage")
    too_short = prose(49, "too short")
    cases = [
        (f"{paragraph}\nsee {passage} and {too_short}",) * 2,
        (f"Title\n{replace_word(paragraph, 45, 'changed')}\nEnd", "Title\nEnd"),
        (
            f"{prose(200, 1)} {passage} {prose(200, 2)}",
            f"{prose(200, 1)} {prose(200, 2)}",
        ),
        (f"{prose(200, 3)} {too_short} {prose(200, 4)}",) * 2,
        (f"quoted: {passage}\nnext line", "quoted: \nnext line"),
        (paragraph, ""),
    ]
    input_rows, expected_rows = (
        numbered(texts) + make_edge_case_rows() for texts in zip(*cases)
    )
    rows = collect_rows(remove_repeated_passages(documents(spark, input_rows)))
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"mine"}
    assert sort_rows((row["doc_id"], row["text"]) for row in rows) == sort_rows(
        (r["doc_id"], r["text"]) for r in expected_rows
    )
    assert sorted(row["doc_id"] for row in rows if row["removed_bytes"]) == [1, 2, 4, 5]


def test_removes_consecutive_short_duplicate_paragraphs_totalling_min_words(spark):
    first = prose(30, "first")
    second = prose(18, "second")
    shorter = prose(17, "third")
    heading = prose(2, "heading")
    opening, middle, closing = (
        prose(22, part) for part in ("opening", "middle", "closing")
    )
    edited = [replace_word(first, 29, f"edit{n}") for n in range(4)]
    cases = [
        (f"{first}\n{heading}\n{second}\n{shorter}",) * 2,
        (
            f"Fifty words\n{edited[0]}\n\n{heading}\n \n{second}\nEnd",
            "Fifty words\nEnd",
        ),
        (f"One fewer\n{edited[1]}\n{heading}\n{shorter}",) * 2,
        (f"{edited[2]}\nsomething new\n{heading}\n{second}",) * 2,
        (f"{opening}\n{middle}\n{closing}",) * 2,
        (
            f"One edit\n{opening}\n{replace_word(middle, 11, 'edit')}\n{closing}\nLast",
            "One edit\nLast",
        ),
        (f"{opening}\n{prose(22, 'unrelated')}\n{closing}",) * 2,
        (f"At the end\n{edited[3]}\n{second}\n{shorter}", "At the end"),
    ]
    input_rows, expected_rows = (numbered(texts) * 2 for texts in zip(*cases))
    rows = collect_rows(remove_repeated_passages(documents(spark, input_rows)))
    assert sort_rows((row["doc_id"], row["text"]) for row in rows) == sort_rows(
        (r["doc_id"], r["text"]) for r in expected_rows
    )


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
