"""Tests for benchmark decontamination. All questions and the people in them are fictional."""

from __future__ import annotations

import random
import re
from itertools import groupby

import pytest

from squadlake.llm import decontamination, lexicon
from squadlake.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
    find_uncheckable_items,
)
from squadlake.llm.jobs import detect_benchmark_contamination
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_rows,
    to_sorted_tuples,
)

WALK_TEMPLATE = (
    "{0} walks {2} {4} while {1} walks {3} {5} along the river. "
    "How many {6} ahead of {7} is {8} then?"
)
QUESTION = WALK_TEMPLATE.format(
    "Tom", "Mary", 3, 5, "miles", "miles", "miles", "Tom", "Mary"
)
WAGES_TEMPLATE = "{} earns {} dollars an hour for babysitting and worked {} minutes"
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (2, generate_text(2, 60)),
    (3, "Which planet has the shortest night?"),
    (4, "Say yes"),
    (5, "12 + 15 + 7 + 1 + 99 + 3 + 8 + 2 + 41"),
    (6, None),
    (None, generate_text(7, 20)),
    (7, WAGES_TEMPLATE.format("Weng", 12, 50)),
    (8, "Spell 12 backwards"),
    (9, "?!"),
]

# Maps each text to (ID of the leaked item, whether it is a variant with substituted values).
CONTAMINATED_TEXTS = {
    f"{generate_text(10, 50)} {QUESTION} {generate_text(11, 50)}": (1, False),
    QUESTION.upper().replace(" ", "\n"): (1, False),
    WALK_TEMPLATE.format(
        "Zorblax",
        "Ann Quux",
        "1,200.5",
        "twenty one",
        *["km"] * 3,
        "Zorblax",
        "Ann Quux",
    ): (1, True),
    WALK_TEMPLATE.format("mary", "tom", 1, 1, "foot", "feet", "feet", "mary", "tom"): (
        1,
        True,
    ),
    f"see {' '.join(generate_text(2, 60).split()[20:33])} there": (2, False),
    "Quiz: which planet has the shortest night? Guess!": (3, False),
    "Add 12+15+7+1+99+3+8+2+41.": (5, False),
    generate_text(7, 20): (None, False),
    WAGES_TEMPLATE.format("Mary", 15, 40): (7, True),
    WAGES_TEMPLATE.format("Zorblax", 15, 40): (7, True),
    f"and so {WAGES_TEMPLATE.format('Zorblax', 15, 40)}": (7, True),
    "Say yes": (4, False),
    f"{generate_text(12, 20)}\r\n  say, YES!\n{generate_text(13, 20)}": (4, False),
    "Quiz\nspell seven backwards.": (8, True),
}
CLEAN_TEXTS = [
    WALK_TEMPLATE.format("Omar", "Lisa", 7, 9, "km", "km", "km", "Hans", "Lisa"),
    WALK_TEMPLATE.format("Omar", "Omar", 7, 9, "km", "km", "km", "Omar", "Omar"),
    WALK_TEMPLATE.format("Omar", "Lisa", 7, 9, "km", "kg", "hours", "Omar", "Lisa"),
    " ".join(generate_text(2, 60).split()[20:32]),
    "They say yes",
    "Say yes or no",
    "13+16+8+2+98+4+9+3+42",
    "?!",
    "Add 13+16+8+2+98+4+9+3+42.",
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("sieve_words", [2**22, 1])
def test_flags_only_copies_and_consistent_variants(spark, monkeypatch, sieve_words):
    monkeypatch.setattr(decontamination, "_MAX_SIEVE_WORDS", sieve_words)
    rows = [*enumerate([*CONTAMINATED_TEXTS, *CLEAN_TEXTS]), *EDGE_CASE_ROWS]
    result_df = find_contamination(documents(spark, rows), benchmark(spark))
    expected = [
        (
            doc_id,
            text in CONTAMINATED_TEXTS,
            *CONTAMINATED_TEXTS.get(text, (None, None)),
        )
        for doc_id, text in rows
    ]
    assert to_sorted_tuples(result_df.drop("n_items", "coverage")) == to_sorted_tuples(
        expected
    )


def test_detects_variants_of_placeholder_heavy_items(spark):
    race_prompt = (
        "Sort the runners of this race by the pace that they kept up to the end:"
    )
    items = [
        (1, "Convert 3 hours 20 minutes to seconds"),
        (2, "Add 1 km 2 miles 3 feet 4 kg 5 hours 6 minutes 7 seconds 8 days"),
        (None, "What is the sum of 1 km 2 miles 3 feet 4 kg 5 hours"),
        (4, f"{race_prompt} Tom 3 km Mary 4 km Omar 5 km Lisa 3 km"),
    ]
    contaminated_texts = {
        "Quiz: convert 7 days 5 hours to minutes. Go!": (1, 1.0, True),
        "Convert 3 hours 20 minutes to seconds": (1, 1.0, False),
        "Add 9 km 8 miles 7 feet 6 kg 5 hours 4 minutes 3 seconds 2 days": (
            2,
            1.0,
            True,
        ),
        "So what is the sum of 9 km 8 miles 7 feet 6 kg 2 hours?": (None, 1.0, True),
        f"{race_prompt} Hans 6 km Ann 7 km Tom 8 km Mary 6 km": (4, 1.0, True),
        f"{race_prompt} Hans 6 km Ann 7 km Tom 8 km Mary 9 km": (4, 21 / 28, True),
    }
    clean_texts = [
        "Convert 7 days 5 hours to taste",
        "We ran 7 days 5 hours to minutes",
        "Add 9 km 8 miles 7 feet 6 kg 5 hours 4 minutes 3 seconds",
        "What is the sum of 9 km 8 miles or else 1 km 7 feet 6 kg 2 hours",
        " ".join(f"{n} km" for n in range(200)),
    ]
    rows = list(enumerate([*contaminated_texts, *clean_texts]))
    result_df = find_contamination(documents(spark, rows), benchmark(spark, items))
    expected = [
        (doc_id, text in contaminated_texts, *contaminated_texts.get(text, (None,) * 3))
        for doc_id, text in rows
    ]
    assert to_sorted_tuples(result_df.drop("n_items")) == to_sorted_tuples(expected)


def test_only_items_without_tokens_are_uncheckable(spark):
    assert to_sorted_tuples(find_uncheckable_items(benchmark(spark))) == [(6,), (9,)]


def tokenize_variants(text: str) -> list[list[tuple]]:
    """Tokenize simple text into ``(symbol, value)`` pairs: verbatim and in both template forms."""
    words = re.findall(r"\w+", text)
    mid_sentence_names = {
        word.lower() for word in re.findall(r"(?<=\w )[A-Z]\w+", text)
    }

    def to_template(ambiguous_as_name: bool) -> list[tuple]:
        def get_placeholder(word: str) -> str | None:
            if word.isdigit() or word.removesuffix("s") in lexicon.UNITS:
                return "<number>" if word.isdigit() else "<unit>"
            is_capitalized = (
                word.istitle() and word.lower() not in lexicon.FUNCTION_WORDS
            )
            is_name = is_capitalized and (
                ambiguous_as_name or word.lower() in mid_sentence_names
            )
            return "<name>" if is_name or word.lower() in lexicon.GIVEN_NAMES else None

        return [
            token
            for placeholder, run in groupby(words, get_placeholder)
            for token in (
                [(placeholder, " ".join(run))]
                if placeholder
                else [(w.lower(), None) for w in run]
            )
        ]

    return [
        [(word.lower(), None) for word in words],
        to_template(False),
        to_template(True),
    ]


def coverage(item: list[tuple], text: list[tuple]) -> float:
    """Return the fraction of item tokens in consistent runs of 8+, or 0 if fewer than 13 match."""
    covered = set()
    for offset in range(-len(item), len(text)):
        positions = range(max(-offset, 0), min(len(item), len(text) - offset))
        runs = groupby(positions, lambda pos: item[pos][0] == text[pos + offset][0])
        matching_runs = [list(run) for is_match, run in runs if is_match]
        matched = [pos for run in matching_runs if len(run) >= 8 for pos in run]
        substitutions = {
            (item[pos], text[pos + offset]) for pos in matched if item[pos][1]
        }
        names = [token for _, token in substitutions if token[0] == "<name>"]
        if len(dict(substitutions)) == len(substitutions) and len(set(names)) == len(
            names
        ):
            covered.update(matched)
    return len(covered) / len(item) if len(covered) >= 13 else 0


@pytest.mark.parametrize("max_sharing", [2, 100])
def test_generated_variants_match_brute_force_reference(
    spark, monkeypatch, max_sharing
):
    monkeypatch.setattr(decontamination, "_MAX_SHARING", max_sharing)
    rng = random.Random(1)
    value_pools = [
        ["Tom", "Mary", "Weng", "Zorblax"],
        ["3", "5", "40"],
        ["km", "kg", "hours"],
    ]

    def generate_words(seed: int, count: int) -> list[str]:
        return re.findall(r"\w+", generate_text(seed, count).lower())

    def render_template(parts: list, consistent: bool = True) -> str:
        sampled_values = [rng.sample(pool, 2) for pool in value_pools]
        return " ".join(
            (
                part
                if isinstance(part, str)
                else sampled_values[part[0]][part[1] if consistent else 0]
            )
            for part in parts
        )

    def generate_question(seed: int) -> list:
        slots = [(0, 0), *((rng.randrange(3), rng.randrange(2)) for _ in range(5))]
        return [
            part
            for n, slot in enumerate(slots)
            for part in (slot, *generate_words(9 * seed + n, 3))
        ]

    prompts = [[], [*generate_words(1000, 10), "."], [*generate_words(1001, 16), "."]]
    templates = [
        prompts[n % 3] + generate_question(n) + generate_words(1002, 9 * (n % 2))
        for n in range(18)
    ]
    items = list(enumerate(map(render_template, templates)))
    texts = [
        render_template(prompt + ["x"] + generate_words(1002, n))
        for prompt in prompts
        for n in (0, 9)
    ]
    for template in templates * 5:
        start = rng.choice([0, rng.randrange(len(template))])
        excerpt = template[start : start + rng.randrange(10, 50)]
        texts.append(render_template(excerpt, consistent=rng.random() < 0.7))

    def compute_expected(text: str) -> tuple:
        coverages = [
            max(map(coverage, tokenize_variants(item), tokenize_variants(text)))
            for _, item in items
        ]
        return sum(fraction > 0 for fraction in coverages), max(coverages) or None

    expected = [(doc_id, *compute_expected(text)) for doc_id, text in enumerate(texts)]
    assert {0, 1, 3, 6} <= {count for _, count, _ in expected}
    result_df = find_contamination(
        documents(spark, enumerate(texts)), benchmark(spark, items)
    )
    assert to_sorted_tuples(
        result_df["doc_id", "n_items", "coverage"]
    ) == to_sorted_tuples(expected)


def test_shared_prompt_does_not_cause_join_explosion(spark):
    prompts = [generate_text(1, 11).lower(), generate_text(2, 20).lower()]
    items = [(n, f"{prompts[n % 2]} {generate_text(n + 10, 15)}") for n in range(300)]
    docs_df = documents(
        spark,
        [(n, f"{generate_text(-n - 999, 9)} {prompts[n % 2]} end") for n in range(400)],
    )
    long_prompt_window_count = 3 * (20 - 7)
    joined_df = decontamination._find_shared_windows(
        docs_df, benchmark(spark, items), MatchConfig()
    )
    assert joined_df.count() <= 200 * long_prompt_window_count


def test_drops_only_contaminated_rows_with_null_or_duplicate_ids(spark):
    docs_df = documents(
        spark, [(None, QUESTION), (9006, QUESTION), (9006, QUESTION), *EDGE_CASE_ROWS]
    )
    clean_df = drop_contaminated(docs_df, benchmark(spark))
    assert to_sorted_tuples(clean_df) == to_sorted_tuples(
        documents(spark, EDGE_CASE_ROWS)
    )


def test_empty_corpus_or_benchmark_yields_no_contamination(spark):
    assert find_contamination(documents(spark, []), benchmark(spark)).collect() == []
    result_df = find_contamination(
        documents(spark, [(1, QUESTION), (2, "")]), benchmark(spark, [])
    )
    assert to_sorted_tuples(result_df) == [
        (doc_id, False, 0, None, None, None) for doc_id in (1, 2)
    ]


def test_job_flags_sample_documents_with_13_gram_overlap(spark, sample_dir):
    def extract_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"\w+", text.casefold())
        return set(zip(*(words[offset:] for offset in range(13))))

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(text)
            for (text,) in read_sample_rows(sample_dir, "benchmark", ["text"])
        )
    )
    expected = [
        (doc_id, not benchmark_ngrams.isdisjoint(extract_ngrams(text)))
        for doc_id, text in read_sample_rows(sample_dir)
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    result_df = detect_benchmark_contamination(spark, sample_dir)
    assert to_sorted_tuples(
        result_df.select("doc_id", "contaminated")
    ) == to_sorted_tuples(expected)
