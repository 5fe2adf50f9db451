"""Spelling variants against a comparison of all pairs of words."""

from collections import Counter
from random import Random

from gridspark.llm.spelling_variants import near_words, spelling_variants, word_occurrences


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(counts: dict[str, int]) -> set[tuple]:
    form = {}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None
    rows = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return rows


def test_words_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "CafÉs, the CAT's 12x\nähre", "a"), (2, None, "b"), (3, "", "c"),
                                  (None, "42 -", "d")], "doc_id long, text string, word string")
    assert [tuple(r) for r in word_occurrences(docs).collect()] == [
        (1, w) for w in ["cafÉs", "the", "cat", "s", "x", "ähre"]]


def test_near_words_equal_all_pairs(spark):
    draw = Random(5)
    words = list({"".join(draw.choices("abé", k=draw.randint(6, 8))) for _ in range(400)})
    frame = spark.createDataFrame([(w, 5) for w in words], "word string, n long")
    found = [(r["word"], r["near"]) for r in near_words(frame).collect()]
    assert sorted(found) == sorted((a, b) for a in words for b in words if one_edit(a, b))


def test_chains_ties_and_thresholds(spark):
    # Made-up words: a chain of ever more frequent spellings, a tie, rare and short words.
    counts = {"abcdef": 5, "abcdefg": 25, "abcdefgh": 130, "abcdefghi": 700, "zzzzzz": 5, "zzzzza": 30,
              "zzzzzb": 30, "alonee": 9, "mmmmmm": 10, "mmmmmn": 49}
    rows = [(w,) for w, n in counts.items() for _ in range(n)]
    rows += [("rarely",)] * 4 + [("short",)] * 50 + [(None,)] * 7
    draw = Random(1)
    draw.shuffle(rows)
    result = spelling_variants(spark.createDataFrame(rows, "word string"))
    assert result.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert Counter(map(tuple, result.collect())) == Counter(expected(counts))


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).isEmpty()
