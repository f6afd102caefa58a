import re
from itertools import permutations

from tillbook.llm import queries


def failed(docs):
    """The filters that each document fails, one after the other."""
    out = []
    for doc_id, text, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        earlier = any((t or "") == text and i is not None and (doc_id is None or i < doc_id) for i, t, _ in docs)
        out.append({name for name, fails in {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": earlier}.items() if fails})
    return out


def plain(docs, labels):
    """Applies the filters of every order one by one."""
    good, toxic = ({(i, x[at]) for i, *x in labels if i is not None} for at in (0, 1))
    rows = [(source or "", fails, (doc_id, 1) in good, (doc_id, 1) in toxic)
            for (doc_id, _, source), fails in zip(docs, failed(docs), strict=True)]
    want, removed_by = {}, {}
    for part in {r[0] for r in rows}:
        for order in permutations("ABCDE"):
            left = every = [r for r in rows if r[0] == part]
            for step, name in enumerate(order, 1):
                removed = [r for r in left if name in r[1]]
                left = [r for r in left if name not in r[1]]
                removed_by[part, name] = removed_by.get((part, name), 0) + len(removed)
                want[part, "".join(order), step] = [
                    len(left), len(removed), sum(name in r[1] for r in every) - len(removed),
                    sum(r[1] == {name} for r in every), sum(r[2] for r in removed), sum(r[3] for r in removed)]
    return {(part, order, step): (*counts, removed_by[part, order[step - 1]])
            for (part, order, step), counts in want.items()}


def test_filter_interactions(spark, folder_of, odd_texts):
    good = " ".join(f"w{i}" for i in range(60))
    texts = [*odd_texts, good, good, good + " #", good.upper(), "A $ a", good.upper(), "x y " * 40, "X | X " * 40]
    docs = [(7 * i, t, ["a", None, "", "b"][i % 4]) for i, t in enumerate(texts)]
    docs += [(None, good, "a"), (None, "only here", "a"), docs[9], (docs[9][0], "other text", "b")]
    labels = [(7 * i, i % 2, i % 3 % 2) for i in range(len(texts))] + [(0, 1, 0), (0, None, None), (None, 1, 1)]
    columns = "part string, row string, failed string, digest string"
    folder = folder_of(
        documents=spark.createDataFrame([(*d, *"xxxx") for d in docs],
                                        f"doc_id long, text string, source string, {columns}").repartition(3),
        labels=spark.createDataFrame([(*x, *"xxxx") for x in labels],
                                     f"doc_id long, quality int, toxic int, {columns}"))
    found = queries.filter_interactions(spark, folder)
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                             "good_lost", "toxic_lost", "shapley"]
    rows = found.collect()
    assert {(r[0], r[1], r[2]): tuple(r[3:]) for r in rows} == plain(docs, labels)
    assert len(rows) == 3 * 120 * 5


def test_no_documents(spark, folder_of):
    folder = folder_of(documents=spark.createDataFrame([], "doc_id long, text string, source string"),
                       labels=spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert queries.filter_interactions(spark, folder).count() == 0
