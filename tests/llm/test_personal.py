import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tillbook.llm.personal import LABELS, SHAPES, Graph, find_personal_data, patterns

#: Made-up addresses and numbers.
PHONE, CARD = "+1 (208) 555-1177", "4111111111111111"


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in doubled) % 10 == 0


def reference(text):
    """The plain patterns, one after another over the whole text."""
    found = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found.append((1, *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub(r"[ -]", "", m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub(r"[^0-9]", "", m[0])) <= 15:
            found.append((3, *m.span()))
    return found


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(["a", "@", ".", "b.c", "_", "%", "1", "25", "256", "-", " ", "+", "(", ")",
                                 "é", "\n", "x@y.z", "1.2.3.4", "0", CARD, PHONE]), max_size=30))
def test_patterns_match_plain_ones(parts):
    assert patterns("".join(parts)) == reference("".join(parts))


def test_long_runs_stay_fast():
    for text in ("1" * 200_000, "a" * 200_000 + "@", "1." * 100_000, "+" * 100_000 + "1", "a@" * 100_000):
        patterns(text)


def test_messages_match_exact_marginals():
    # Three tokens in a row, the first of them certain: a tree, so beliefs are exact.
    graph = Graph()
    graph.add(0, f"{PHONE.replace(' ', '')} 12 34", [(3, 0, 15)])
    rng = np.random.default_rng(1)
    nodes, pairs = rng.normal(size=(SHAPES, LABELS)), [rng.normal(size=(LABELS, LABELS)) for _ in range(2)]
    shapes, labels, links = graph.arrays()
    assert labels.tolist() == [4, 0, 0] and links[0].tolist() == [[0, 1], [1, 2]] and not len(links[1])
    joint = np.exp(nodes[shapes[1]][:, None] + nodes[shapes[2]] + pairs[0][4][:, None] + pairs[0])
    got = graph.beliefs(nodes, pairs)
    np.testing.assert_allclose(got[1], joint.sum(axis=1) / joint.sum(), atol=5e-3)
    np.testing.assert_allclose(got[2], joint.sum(axis=0) / joint.sum(), atol=5e-3)


def test_repeated_numbers_get_the_same_label(documents):
    # The number returns without its country code, where no pattern takes it.
    texts = [f"call +1208555{n} or, later, (208)555{n} then" for n in range(1000, 1060)]
    texts += [f"about 12 words {n} here" for n in range(60)]
    docs = documents(texts)
    without = {r["doc_id"]: r for r in find_personal_data(docs).collect()}
    assert all([s["kind"] for s in without[10 * i]["written"]] == ["phone"] for i in range(60))
    for i in range(60):
        start = texts[i].index("(208)")
        assert [tuple(s) for s in without[10 * i]["inferred"]] == [("phone", start, start + 12)]
    assert not any(without[10 * i]["inferred"] for i in range(60, 120))


def test_a_repeat_counts_even_where_its_form_is_mostly_something_else(documents):
    # Made-up order numbers look just like the phone number without its country code.
    texts = ["call +12085551177 or, later, 2085551177 then"]
    texts += [f"order {n} came" for n in range(3000000000, 3000005000)]
    rows = find_personal_data(documents(texts)).where("size(inferred) > 0").collect()
    assert [(r["doc_id"], [tuple(s) for s in r["inferred"]]) for r in rows] == [(0, [("phone", 29, 39)])]


def test_every_repeat_in_a_long_text_is_found(documents):
    # A made-up number, written in full once and in short form many times.
    texts = ["call +12085551177 or " + " ".join(f"then 2085551177 and {n} more" for n in range(60))]
    texts += [f"order {n} came" for n in range(3000000000, 3000005000)]
    row = find_personal_data(documents(texts)).where("doc_id = 0").first()
    starts = [m.start() for m in re.finditer(r"\b2085551177", texts[0])]
    assert [tuple(s) for s in row["inferred"]] == [("phone", a, a + 10) for a in starts]


def test_numbers_written_in_groups_are_compared_whole(documents):
    # Made-up numbers; other digits stand right before and after some repeats.
    texts = ["call +44 20 7946 0958 or 020 7946 0958 then, since 2019 020 7946 0958 12 times",
             "call +44 20 7946 0958 12 times or 0044 20 7946 0958 or +12085551177,2085551177",
             "rows 1 2 3 4 5 6 7 8 9 10 11 12 13 14 15"]
    rows = find_personal_data(documents(texts)).orderBy("doc_id").collect()
    assert [[texts[i][s["start"]:s["end"]] for s in r["inferred"]] for i, r in enumerate(rows)] \
        == [["020 7946 0958"] * 2, ["0044 20 7946 0958", "2085551177"], []]


def test_a_sure_form_is_found_without_other_personal_data(documents):
    # Made-up numbers, whose short form is a phone number wherever the full one is known.
    texts = [f"call +1208555{n} or, later, (208)555{n} then" for n in range(1000, 1060)]
    row = find_personal_data(documents([*texts, "call (208)5559999 then"])).where("doc_id = 600").first()
    assert [tuple(s) for s in row["inferred"]] == [("phone", 5, 17)]


def test_odd_texts(documents, odd_texts):
    texts = [*odd_texts, f"\U0001f600 {PHONE}, {CARD} a@b.co 1.2.3.4"]
    rows = find_personal_data(documents(texts)).collect()
    kinds = ["email", "ip", "card", "phone"]
    for r in rows:
        assert [(kinds.index(s["kind"]), s["start"], s["end"]) for s in r["written"]] \
            == reference(texts[r["doc_id"] // 10] or "")
    assert len(rows) == len(texts)
    assert find_personal_data(documents([])).count() == 0
