import random

from tillbook.llm.quality import fit, grade, grades_of, keep_selected


def texts(count, seed):
    """Made-up texts: good ones, poor ones full of symbols, ones with an insult."""
    chance = random.Random(seed)
    out = []
    for i in range(count):
        words = [chance.choice("lorem ipsum dolor sit amet elit sed magna".split()) + str(chance.randrange(50))[:1]
                 for _ in range(chance.randrange(20, 200))]
        if i % 4 == 1:
            words = [w + "###" for w in words]
        if i % 4 == 2:
            words.insert(chance.randrange(len(words)), chance.choice(["Ruffian,", "scoundrel", "RUFFIAN"]))
        out.append((" ".join(words), (2, 1, 0, 2)[i % 4]))
    return out


def test_held_out_grades(documents, spark):
    rated, unseen = texts(600, 1), texts(400, 2)
    ratings = spark.createDataFrame([(10 * i, g, "x") for i, (_, g) in enumerate(rated)],
                                    "doc_id long, grade int, text string")
    model = fit(documents([t for t, _ in rated]), ratings, top=2)
    docs = documents([t for t, _ in unseen])
    rows = {r["doc_id"]: r for r in grade(docs, model).collect()}
    right = [rows[10 * i]["selected"] == (g == 2) for i, (_, g) in enumerate(unseen)]
    assert sum(right) >= 0.97 * len(right)
    means = [0.0, 0.0, 0.0]
    for i, (_, g) in enumerate(unseen):
        means[g] += rows[10 * i]["expected_grade"] / (200 if g == 2 else 100)
    assert means[0] < means[1] < means[2]
    kept = keep_selected(docs, model)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, r in rows.items() if r["selected"]}


def test_odd_texts_and_ratings(documents, odd_texts, spark):
    docs = documents(odd_texts)
    odd = spark.createDataFrame([(0, 2), (10, None), (20, 7), (30, 0), (99, 1)], "doc_id long, grade int")
    rows = grade(docs, fit(docs, odd, top=2)).collect()
    assert len(rows) == len(odd_texts) and all(0 <= r["top_chance"] <= 1 for r in rows)
    none = fit(docs, odd.where("doc_id = 99"), top=2)
    assert none is None and all(r["selected"] for r in grade(docs, none).collect())
    assert keep_selected(docs, none).count() == len(odd_texts)
    assert grade(documents([]), fit(docs, odd, top=2)).count() == 0


def test_grades_of_labels(spark):
    rows = [(0, 1, 0, 2), (1, 1, 1, 0), (2, 0, 0, 1), (3, 0, 1, 0), (4, None, 0, None), (5, 0, None, None)]
    labels = spark.createDataFrame(rows, "doc_id long, quality int, toxic int, want int")
    assert {r["doc_id"]: r["grade"] for r in grades_of(labels).collect()} == {r[0]: r[3] for r in rows}
