import random
from itertools import takewhile

from hypothesis import given
from hypothesis import strategies as st

from optionbook.llm import queries, suffix_array
from optionbook.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    write_corpus,
    documents,
    numbered,
    make_edge_case_rows,
    sort_rows,
)
from tests.support import by, collect_rows


def common_prefix_length(left, right):
    return sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(left, right)))


def longest_previous_matches(suffixes):
    lengths = (
        max((common_prefix_length(suffix, other) for other in suffixes[:n]), default=0)
        for n, suffix in enumerate(suffixes)
    )
    return {position: length for position, length in enumerate(lengths) if length}


@given(st.text("ab", min_size=1, max_size=30), st.integers(1, 8))
def test_two_pass_lcp_scan_finds_longest_previous_match(text, block_size):
    suffixes = [text[start:] for start in range(len(text))]
    suffix_order = sorted(range(len(text)), key=suffixes.__getitem__)
    lcps = [
        0,
        *(
            common_prefix_length(suffixes[a], suffixes[b])
            for a, b in zip(suffix_order, suffix_order[1:])
        ),
    ]
    rows = list(zip(range(len(text)), suffix_order, lcps))
    blocks = (
        rows[start : start + block_size] for start in range(0, len(rows), block_size)
    )
    first_pass = [
        result
        for rows in blocks
        for result in suffix_array.scan_lcp_intervals(rows, whole=False)
    ]
    second_pass = suffix_array.scan_lcp_intervals(
        sorted(result[:3] for result in first_pass if not result[3]), whole=True
    )
    assert {
        position: lcp
        for _, position, lcp, resolved in [*first_pass, *second_pass]
        if resolved and lcp
    } == longest_previous_matches(suffixes)


def test_suffixes_are_sorted_and_matched_when_symbol_spans_many_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(suffix_array, "BLOCK_RANKS", 16)
    rng = random.Random(5)
    sequences = ["".join(rng.choices("aaabc", k=rng.randint(1, 14))) for _ in range(25)]
    sequences += ["a" * 15, *sequences[:3]]
    rows, suffixes = [], []
    for sequence in sequences:
        first, last = len(rows), len(rows) + len(sequence) - 1
        rows += [
            (first + n, symbol.encode(), first, last)
            for n, symbol in enumerate(sequence)
        ]
        suffixes += [sequence[n:] for n in range(len(sequence))]
    symbols_df = spark.createDataFrame(
        rows, "position long, symbol binary, first long, last long"
    )
    suffix_index = suffix_array.build_suffix_array(symbols_df)
    expected_ranks = {
        position: sum(other < suffix for other in suffixes)
        for position, suffix in enumerate(suffixes)
    }
    assert (
        dict(suffix_index.suffixes.select("position", "rank").collect())
        == expected_ranks
    )
    assert dict(
        suffix_array.find_longest_earlier_matches(suffix_index).collect()
    ) == longest_previous_matches(suffixes)


def test_removes_duplicate_line_runs_and_preserves_edge_case_rows(spark):
    notice = "Cette première ligne revient"
    menu = "Home | About | Contact us"
    cases = [
        (f"{notice}\n}}\n\nfirst text", f"{notice}\n}}\n\nfirst text"),
        (f"déjà\n{notice}\n}}\n\nsecond text", "déjà\nsecond text"),
        ("short lines stay\n}\n\non their own", "short lines stay\n}\n\non their own"),
        (f"at the end\n{notice}", "at the end"),
        (f"{notice}\n}}\n\nfirst text", ""),
        (f"{menu}\n{menu}\n{menu}\nbetween\n{menu} ", f"{menu}\nbetween\n{menu} "),
    ]
    input_rows, expected_rows = (
        numbered(texts) + make_edge_case_rows() for texts in zip(*cases)
    )
    docs_df = documents(spark, input_rows).selectExpr("*", "'mine' AS removed_bytes")
    deduped_df = remove_repeated_lines(docs_df)
    rows = collect_rows(deduped_df)
    assert deduped_df.columns == [*docs_df.columns, "removed_spans"]
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"mine"}
    assert sort_rows((row["doc_id"], row["text"]) for row in rows) == sort_rows(
        (r["doc_id"], r["text"]) for r in expected_rows
    )
    trailing_duplicate_row = next(row for row in rows if row["doc_id"] == 3)
    assert (
        trailing_duplicate_row["removed_spans"],
        trailing_duplicate_row["removed_bytes"],
    ) == ([{"start": 10, "end": 40}], 30)


def test_job_keeps_only_first_occurrence_of_each_line(spark, tmp_path):
    rng, seen, expected = random.Random(3), set(), {}
    doc_lines = [
        [f"line {start + n}" for start in rng.sample(range(300), 3) for n in range(4)]
        for _ in range(40)
    ]
    for doc_id, lines in enumerate(doc_lines):
        expected[doc_id] = "\n".join(
            line for line in dict.fromkeys(lines) if line not in seen
        )
        seen.update(lines)
    data_dir = write_corpus(spark, tmp_path, numbered(map("\n".join, doc_lines)))
    assert (
        by("doc_id", "text", queries.texts_without_repeated_lines(spark, data_dir))
        == expected
    )


def test_min_bytes_applies_only_to_runs_without_words(spark):
    separator = "-" * 19
    cases = [
        (f"Read more\n}}\n中文\n7\n{separator}\n---\nfirst",) * 2,
        ("second\nRead more\nthird\n中文\nfourth\n7", "second\nthird\nfourth"),
        ("Read more\n}\nfifth", "fifth"),
        (
            f"}}\nsixth\n---\nseventh\n{separator}\neighth",
            "}\nsixth\n---\nseventh\neighth",
        ),
    ]
    input_texts, expected_texts = zip(*cases)
    deduped_df = remove_repeated_lines(
        documents(spark, numbered(input_texts), partitions=1)
    )
    assert (
        tuple(row.text for row in deduped_df.orderBy("doc_id").collect())
        == expected_texts
    )


def test_preserves_runs_shorter_than_min_lines(spark):
    docs_df = documents(spark, numbered(["a\nb\n1\nc", "c\n2\na\nb\n3\nb"]))
    deduped_df = remove_repeated_lines(docs_df, min_lines=2, min_bytes=0)
    assert sorted(row.text for row in deduped_df.collect()) == [
        "a\nb\n1\nc",
        "c\n2\n3\nb",
    ]


def test_empty_table(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
