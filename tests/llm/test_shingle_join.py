"""The shingle join against a comparison of all pairs of documents."""

from collections import Counter
from random import Random

import pytest

from gridspark.llm import shingle_join
from gridspark.llm.shingle_join import linking_edges, shingle_set, similar_documents
from gridspark.llm.tables import stored
from gridspark.session import session_settings

SCHEMA = "doc_id long, text string, node long, n string, shingle int"


def components(docs: list[tuple], words_each: int, percent: int) -> Counter:
    sets = []
    for _, text in docs:
        words = (text or "").encode().lower().split()      # A-Z only
        sets.append({tuple(words[i:i + words_each]) for i in range(max(len(words) - words_each + 1, 1))} if words else set())
    root = list(range(len(docs)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                root[find(i)] = find(j)
    lowest = {}
    for i, (doc_id, _) in enumerate(docs):
        if doc_id is not None:
            lowest[find(i)] = min(doc_id, lowest.get(find(i), doc_id))
    return Counter((doc_id, len(own), lowest.get(find(i)) if own else doc_id) for i, ((doc_id, _), own) in enumerate(zip(docs, sets)))


def corpus() -> list[tuple]:
    draw = Random(11)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(draw.choices(words, k=draw.choice([3, 12, 60, 200]))) for _ in range(60)]
    passage = " ".join(draw.choices(words, k=50))
    texts += [f"{text} {passage}" for text in texts[:40]]
    for _ in range(150):                       # one large family and several small ones
        changed = texts[draw.choice([2, 2, 2, 5, 9, 11, 70])].split()
        for _ in range(draw.randint(1, 5)):
            changed[draw.randrange(len(changed))] = draw.choice(words)
        texts.append(" ".join(changed))
    texts += ["A b", "a  B", "one", None, "", " \t ", None, texts[2], texts[2], "é É", "é é"]
    docs = list(enumerate(texts))
    draw.shuffle(docs)
    return docs + [docs[3], (None, texts[5]), (None, "nobody else has this text at all"), (None, None)]


@pytest.mark.parametrize("group", [1_000_000, 2000])
@pytest.mark.parametrize("words_each,percent", [(4, 85), (5, 80)])
def test_equals_all_pairs(spark, monkeypatch, group, words_each, percent):
    monkeypatch.setattr(shingle_join, "GROUP_SHINGLES", group)
    docs = corpus()
    frame = spark.createDataFrame([(*row, 1, "x", 2) for row in docs], SCHEMA)
    found = Counter(map(tuple, similar_documents(frame, words_each, percent).collect()))
    assert found == components(docs, words_each, percent)


def test_no_documents(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_edges_connect_what_pairs_connect():
    texts = [text for _, text in corpus() if text and text.strip()]
    found = linking_edges([shingle_set(text, 4) for text in texts], 85)
    assert len(found) == len(texts) - len({c for _, _, c in components(list(enumerate(texts)), 4, 85)})


def test_only_texts_of_placed_nodes_are_shuffled(spark, capsys):
    docs = stored(spark.createDataFrame(corpus(), "doc_id long, text string"), "documents")
    marked = stored(shingle_join.marked_documents(docs, 4, 85), "marked-documents")
    placed = marked.where("n > 150").selectExpr("node", "explode(array(1, 2)) as group", "0 as block").distinct()
    with session_settings(spark, {**shingle_join.SIFT_TEXTS, "spark.sql.autoBroadcastJoinThreshold": "-1"}):
        found = shingle_join.with_sets(placed, docs, marked, 4)
        found.explain()
        rows = found.collect()
    assert "might_contain" in capsys.readouterr().out
    sizes = {r.node: r.n for r in marked.collect() if r.n > 150}
    assert Counter((r.node, r.group, r.block, len(r.shingles)) for r in rows) == \
        Counter((node, group, 0, n) for node, n in sizes.items() for group in (1, 2))


def test_texts_are_sent_to_their_blocks_once(spark, capsys):
    docs = stored(spark.createDataFrame(corpus(), "doc_id long, text string"), "documents")
    marked = stored(shingle_join.marked_documents(docs, 4, 85), "marked-documents")
    placed = marked.where("n > 0").selectExpr("node", "pmod(node, 7) as group", "0 as block").distinct()
    keys = ["group", "block"]
    found = shingle_join.with_sets(placed, docs, marked, 4).mapInPandas(
        lambda batches: shingle_join.each_block(
            batches, keys, lambda block: block.groupby(keys, as_index=False).agg(nodes=("node", "size"))),
        "group long, block int, nodes long")
    found.explain()
    # Above the sets, which are eight bytes a word and do not compress, nothing is shuffled.
    assert "Exchange" not in capsys.readouterr().out.split("ArrowEvalPython")[0]
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, placed.groupBy(*keys).count().collect()))
