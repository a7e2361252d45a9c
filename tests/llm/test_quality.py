import random
from collections import Counter

from clickmill.llm import queries
from clickmill.llm.quality import RepetitionRules, drop_repetitive, assess_quality
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    random_text,
    split_words,
)
from tests.support.tables import get_physical_plan, values


def expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    duplicate_lines = [line for i, line in enumerate(lines) if line in lines[:i]]
    metrics = {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_lines": len(lines),
        "n_dup_lines": len(duplicate_lines),
        "dup_line_chars": len("".join(split_words(" ".join(duplicate_lines)))),
    }
    for n in range(2, 11):
        ngrams = list(zip(*(words[offset:] for offset in range(n)), strict=False))
        counts, first_starts = Counter(ngrams), dict(
            zip(ngrams[::-1], range(len(ngrams))[::-1], strict=True)
        )
        starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
        if n == 3:
            metrics["n_repeat_words"] = len(
                {start + offset for start in starts for offset in range(n)}
            )
        if n < 5:
            metrics[f"top_{n}gram_chars"] = max(
                (counts[ngrams[s]] * len("".join(ngrams[s])) for s in starts), default=0
            )
        else:
            covered = {
                start + offset
                for start in starts
                if start > first_starts[ngrams[start]]
                for offset in range(n)
            }
            metrics[f"dup_{n}gram_chars"] = sum(len(words[pos]) for pos in covered)
    return metrics


def assert_metrics_match(result_df, rows):
    assert values(result_df, "doc_id", *expected_metrics("")) == sort_rows(
        (n, *expected_metrics(text).values()) for n, text in rows
    )


def test_edge_case_and_repetitive_text_metrics_match_reference(spark):
    rng = random.Random(1)
    rows = EDGE_CASE_ROWS + [
        (n, "".join(rng.choices(["a ", "éb ", "\n", "#\t"], k=n % 90)))
        for n in range(100, 300)
    ]
    assert_metrics_match(assess_quality(make_documents_df(spark, rows)), rows)


def test_rule_threshold_boundaries(spark):
    unique_words = [f"w{n:03}" for n in range(200)]
    repeated_trigrams = [
        word for n in range(0, 30, 3) for word in (*unique_words[n : n + 3], f"x{n:03}")
    ]
    lenient_rules = RepetitionRules(top_gram_shares={}, dup_gram_shares={10: 0.1})
    cases = {
        " ".join(unique_words[:49]): (True, False),
        " ".join(unique_words[:50]): (False, True),
        " ".join(unique_words[:80] + repeated_trigrams): (False, True),
        " ".join(unique_words[:79] + repeated_trigrams): (True, False),
        " ".join(unique_words[:90] + unique_words[:10]): (False, True),
        " ".join(unique_words[:89] + unique_words[:10]): (False, False),
        "\n".join([random_text(n, 20) for n in range(6)] + ["ad"] * 4): (False, True),
        "\n".join([random_text(n, 20) for n in range(6)] + ["ad"] * 5): (False, False),
    }
    actual = values(
        assess_quality(make_documents_df(spark, enumerate(cases)), lenient_rules),
        "doc_id",
        "base_failed",
        "kept",
    )
    assert [row[1:] for row in actual] == list(cases.values())


def test_filter_preserves_passing_rows_and_computes_metrics_once(odd_docs, work):
    filtered_df = drop_repetitive(work.save(odd_docs))
    assert filtered_df.columns == odd_docs.columns
    assert values(filtered_df, "doc_id") == [None, -(2**63), 6, 6, 6, 7, 2**63 - 2]
    assert get_physical_plan(filtered_df).count("over_texts(") == 1


def test_empty_input(no_docs):
    assert assess_quality(no_docs).isEmpty()


def test_sample_corpus_metrics_and_retention_rate(spark, corpus_dir, corpus):
    result_df = queries.quality_verdicts(spark, corpus_dir)
    assert_metrics_match(result_df, corpus)
    high_quality_df = result_df.join(
        spark.read.parquet(f"{corpus_dir}/labels.parquet").filter("quality = 1"),
        "doc_id",
    )
    kept_flags = values(high_quality_df.filter("NOT base_failed"), "kept")
    assert sum(kept_flags) >= 0.99 * len(kept_flags)
