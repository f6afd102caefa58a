import re

from tillbook.llm import secrets

#: Made-up credentials and text around them.
KEY, HEX = "AKIA" + "Q" * 14, "0f" * 20
TEXTS = [
    None, "", "plain", f"Secret = '{HEX}' and {KEY}", f"\U0001f600 é {KEY}{KEY}\n{KEY}",
    "password=short token: abcdefgh12 API_KEY=\"zzzzzzzz\"", "secret=token: abcdefghij", "AKIA AKIAshort",
    "token=" * 400, f"token=abcdefgh {HEX} " * 300, f"Secret = '{HEX}' and {KEY}", "ſecret=abcdefghij",
]


def reference(text):
    found = {"assign": [], "access": [], "hex": []}
    for m in re.finditer(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                         text, re.IGNORECASE | re.ASCII):
        if len(m[2]) >= 8:
            found["assign"].append(m.span())
    for name, pattern, least in (("access", "AKIA[A-Z0-9]+", 16), ("hex", "[0-9a-f]+", 32)):
        found[name] = [m.span() for m in re.finditer(pattern, text) if len(m[0]) >= least]
    return found


def redacted(text):
    marks = sorted(s for spans in reference(text).values() for s in spans)
    out, at = [], 0
    for start, end in marks:
        if start >= at:
            out += [text[at:start], "<secret>"]
        at = max(at, end)
    return "".join(out) + text[at:]


def test_findings_and_redaction(documents, scratch):
    docs = documents(TEXTS)
    assert secrets.scan(docs, f"{scratch}/ledger", "doc_id", "text") == len({t or "" for t in TEXTS})
    found = secrets.findings(docs, f"{scratch}/ledger", "doc_id", "text")
    for r in found.collect():
        want = reference(TEXTS[r["doc_id"] // 10] or "")
        assert {k: [tuple(s) for s in r[k]] for k in want} == want
    clean = secrets.redact(docs, found)
    assert clean.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in clean.collect()} \
        == {10 * i: t and redacted(t) for i, t in enumerate(TEXTS)}


def test_only_new_pairs_are_scanned(documents, spark, scratch):
    ledger = f"{scratch}/ledger"
    docs = documents(TEXTS)
    first = secrets.scan(docs, ledger, "doc_id", "text")
    assert secrets.scan(docs, ledger, "doc_id", "text") == 0
    # A later version of the corpus brings one new text in two places.
    later = documents([*TEXTS, f"new {KEY}", f"new {KEY}"])
    assert secrets.scan(later, ledger, "doc_id", "text") == 1
    # A new rule reads every blob again, and only for itself.
    word = secrets.Rule("word", 1, "new")
    rules = (*secrets.RULES, word)
    assert secrets.scan(later, ledger, "doc_id", "text", rules) == first + 1
    scanned = secrets.read_ledger(spark, ledger).selectExpr("blob", "explode(map_keys(found)) AS rule")
    assert scanned.count() == scanned.distinct().count() == 4 * (first + 1)
    rows = {r["doc_id"]: r for r in secrets.findings(later, ledger, "doc_id", "text", rules).collect()}
    for i in (len(TEXTS), len(TEXTS) + 1):
        assert [tuple(s) for s in rows[10 * i]["word"]] == [(0, 3)]
        assert [tuple(s) for s in rows[10 * i]["access"]] == [(4, 22)]


def test_no_versions(documents, scratch):
    docs = documents([])
    assert secrets.scan(docs, f"{scratch}/ledger", "doc_id", "text") == 0
    assert secrets.findings(docs, f"{scratch}/ledger", "doc_id", "text").count() == 0
