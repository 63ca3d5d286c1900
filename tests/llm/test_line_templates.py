import math
import random
import re
from collections import Counter, defaultdict

import pytest

from mostrador.llm.line_templates import drop_recurring_lines
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    read_input_rows,
    generate_text,
    has_same_rows,
)


def brute_force(rows, min_documents=3, depth=2, similarity=0.7, min_values=10):
    def tokenize(line):
        raw_tokens = re.findall(r"[^ \t-\r]+", line)
        masked = [
            "<*>" if re.search("[0-9@]|://", token) else token for token in raw_tokens
        ]
        return tuple(masked if set(masked) - {"<*>"} else raw_tokens)

    def get_token_keys(pattern):
        return [
            (len(pattern), pattern[:depth], position, token)
            for position, token in enumerate(pattern)
        ]

    def get_min_matches(pattern):
        return math.ceil(round(len(pattern) * similarity, 6))

    patterns = {
        tokenize(line) for _, text in rows for line in (text or "").split("\n")
    } - {()}
    support = Counter(key for pattern in patterns for key in get_token_keys(pattern))
    templates, frames = {}, {}
    for pattern in patterns:
        counts = [support[key] for key in get_token_keys(pattern)]
        min_support = sorted(counts)[-get_min_matches(pattern)]
        templates[pattern] = tuple(
            token if n >= min_support else "<*>"
            for token, n in zip(pattern, counts, strict=True)
        )
        median_support = sorted(counts)[len(pattern) // 2]
        frames[pattern] = frozenset(
            key
            for key in get_token_keys(pattern)
            if min_values * support[key] > median_support
        )
    matching_docs = defaultdict(set)
    for doc_id, text in rows:
        for pattern in filter(None, map(tokenize, (text or "").split("\n"))):
            matching_docs[templates[pattern]].add((doc_id, text))
            matching_docs[frames[pattern]].add((doc_id, text))
    variant_counts = Counter(frames.values())
    recurring_frames = [
        frame
        for frame, n in variant_counts.items()
        if n >= min_values and len(matching_docs[frame]) >= min_documents
    ]
    recurring_templates = defaultdict(set)
    for pattern, template in templates.items():
        if len(matching_docs[template]) >= min_documents:
            recurring_templates[template].update(get_token_keys(pattern))
    boilerplate = set()
    for pattern in patterns:
        keys = set(get_token_keys(pattern))
        is_similar = any(
            len(keys & template_keys) >= get_min_matches(pattern)
            for template_keys in recurring_templates.values()
        )
        if is_similar or any(frame <= keys for frame in recurring_frames):
            boilerplate.add(pattern)

    expected = []
    for doc_id, text in rows:
        lines = text.split("\n") if text else []
        dropped = [n for n, line in enumerate(lines) if tokenize(line) in boilerplate]
        cleaned_text = "\n".join(
            lines[n] for n in sorted(set(range(len(lines))) - set(dropped))
        )
        expected.append(
            (doc_id, cleaned_text if dropped else text, len(lines), dropped)
        )
    return expected


def get_retained_lines(spark, lines):
    """Treat each entry as a document and return the non-empty texts left after boilerplate removal."""
    result_df = drop_recurring_lines(documents(spark, list(enumerate(lines))))
    return [row.text for row in sorted(result_df.collect()) if row.text]


def replace_words(line, positions, seed):
    return " ".join(
        generate_text(f"{seed} {n}", 1) if n in positions else word
        for n, word in enumerate(line.split())
    )


def test_generalizes_variable_fields_and_preserves_prose(spark):
    bodies = [f"It was {generate_text(i, 8)}" for i in range(6)]
    rows = [
        (
            n,
            f"Last edited by {generate_text(-n - 1, 1)} on the wiki\n{body}\n\n{n} {n + 9}\nPage  {n} of 20{n}, x@a.example\r",
        )
        for n, body in enumerate(bodies)
    ]
    rows += [
        (10, "Only in two documents\nfirst"),
        (11, "Only in two documents\nsecond"),
        (12, "same\nsame\nsame"),
    ]
    results_by_id = {
        row.doc_id: row
        for row in drop_recurring_lines(documents(spark, rows)).collect()
    }
    for n, body in enumerate(bodies):
        assert (results_by_id[n].text, results_by_id[n].dropped_lines) == (
            f"{body}\n\n{n} {n + 9}",
            [0, 4],
        )
    assert [results_by_id[doc_id].text for doc_id, _ in rows[6:]] == [
        text for _, text in rows[6:]
    ]


def test_drops_variants_of_frequent_line_at_varying_edit_positions(spark):
    rng = random.Random(2)
    footer = generate_text("footer", 10)
    notice = generate_text("notice", 60)
    lines = [footer, notice] * 1000 + [
        replace_words(footer, [n], n) for n in (2, 4, 6, 8)
    ]
    lines += [
        replace_words(notice, rng.sample(range(2, 60), 3), f"notice {n}")
        for n in range(1000)
    ]
    at_threshold = [
        replace_words(footer, range(7, 10), "near"),
        replace_words(notice, range(42, 60), "near"),
    ]
    below_threshold = [
        replace_words(footer, range(6, 10), "far"),
        replace_words(notice, range(41, 60), "far"),
    ]
    assert (
        get_retained_lines(spark, lines + at_threshold + below_threshold)
        == below_threshold
    )


def test_variant_matches_rare_template_sharing_prefix_with_common_template(spark):
    common = generate_text("common", 10)
    rare = replace_words(common, range(5, 10), "rarer")
    hybrid = " ".join(
        common.split()[:6] + rare.split()[6:7] + generate_text("halfway", 3).split()
    )
    assert get_retained_lines(
        spark,
        [common] * 9 + [rare] * 3 + [replace_words(rare, [3, 9], "variant"), hybrid],
    ) == [hybrid]


def test_drops_short_lines_with_word_fields_and_preserves_similar_prose(spark):
    templates = [
        "Posted by {}",
        "Photo by {} {}",
        "Last edited by {} in {}",
        "Last edited by {} on {}",
    ]
    lines = [
        template.format(*generate_text(f"{template} {n}", 2).split())
        for template in templates
        for n in range(500)
    ]
    prose = [
        "Posted letters arrive",
        "Last edited by hand long ago",
        "It was late",
        "It was cold",
        "It was over",
    ]
    prose += [
        f"It was {generate_text(f'clean {n}', 3 + n % 4)}" for n in range(400)
    ] + [generate_text(n, 3) for n in range(100)]
    assert get_retained_lines(spark, lines + prose) == prose


def test_frame_drops_all_matching_lines_only_with_enough_values_and_documents(
    spread_spark,
):
    dropped = [f"Sent by {generate_text(n, 1)}" for n in range(10)]
    dropped += [
        "Seen by {} in {}".format(*generate_text(n, 2).split()) for n in range(20)
    ]
    dropped += [f"Seen by Ana on {generate_text(n, 1)}" for n in range(50)] + [
        "Seen by Ana in Lima"
    ]
    retained = [f"Told by {generate_text(n, 1)}" for n in range(9)] + [
        "\n".join(f"Made by {generate_text(n, 1)}" for n in range(20))
    ]
    assert get_retained_lines(spread_spark, dropped + retained) == retained


def test_large_leaf_groups_and_edge_cases_match_brute_force(spread_spark):
    rng = random.Random(1)
    words = ["a", "b", "c", "d", "é", "f", "g", "7", "x:y", "ftp://z"]

    def generate_line():
        return rng.choice([" ", " ", "\t", "  "]).join(
            rng.choices(words, k=rng.randint(0, 7))
        )

    rows = [(i, f"{generate_line()}\nhot line\n{generate_line()}") for i in range(400)]
    rows += [*EDGE_CASE_ROWS, (500, "\n".join(["hot line", "kept"] * 3000))]
    assert has_same_rows(
        drop_recurring_lines(documents(spread_spark, rows), 2, 1, 0.5),
        brute_force(rows, 2, 1, 0.5),
    )


def test_sample_corpus_matches_brute_force(spark, data_root):
    rows = read_input_rows(data_root, "documents", "doc_id", "text")
    assert has_same_rows(
        drop_recurring_lines(documents(spark, rows)), brute_force(rows)
    )


def test_empty_table(spark):
    assert drop_recurring_lines(documents(spark, [])).collect() == []


def test_rejects_min_documents_of_one(spark):
    with pytest.raises(ValueError):
        drop_recurring_lines(documents(spark, []), min_documents=1)
