import hashlib
import re

from starloom.llm.personal_data import fixed_forms, find_personal_data, mask_personal_data, personal_data_query

FORMS = {  # the plain expressions, without care for long runs
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain(text):
    out = []
    for rank, (kind, form) in enumerate(FORMS.items()):
        for m in re.finditer(form, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else 0, "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}
            if good[kind]:
                out.append((m.start(), rank, m.end(), kind))
    return sorted(out)


# All addresses, numbers and keys are made up for the test.
ODD = [
    "a@b.c x.y%z@q-1.org. @no a@b no@ a@@b.cc a@b.c@d.e", "1.2.3.4 1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.4 1.2.3", "4111 1111 1111 1111 and 4111-1111-1111-1112",
    "+1 (555) 010-2345 +44 20 7946 0958- +1-2 +12345678901234567", "é a@b.co 日 +49 30 1234567", "1" * 3000, "a" * 3000 + "@", "+1 4111111111111111", "", None, "1.2.3.4@5.6.7.8",
    "+1 555" + " " * 12_000 + "010 2345",
]


def test_fixed_forms_equal_the_plain_expressions():
    for text in ODD:
        got = sorted((a, list(FORMS).index(k), b, k) for k, a, b in fixed_forms(text or "") if k in FORMS)
        assert got == plain(text)
    fixed_forms("9" * 2_000_000 + " " + "a" * 2_000_000 + "@ " + "9." * 500_000)


def test_contexts_lead_to_identifiers_without_a_fixed_form(spark):
    rows = [(k, f"some words\nstaff mail: u{k}@site.example and more") for k in range(12)]
    rows += [(100, "our staff mail: person7(at)site here"), (101, "staff mail: person77.site"), (102, "in the year room2024b"), (103, None), (104, ""), (None, "staff mail: person88.site")]
    rows += [(101, "staff mail: person77.site")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, spans string").repartition(3)
    got = {r.doc_id: [(s.kind, s.start, s.end, s.learnt) for s in r.spans] for r in find_personal_data(docs).collect()}
    assert got[101] == [("email", 12, 25, True)] and got[None] == [("email", 12, 25, True)]
    assert got[102] == got[103] == got[104] == [] and got[3] == [("email", 23, 38, False)]
    masked = mask_personal_data(docs)
    assert masked.columns == docs.columns
    texts = sorted((r.doc_id or 0, r.text) for r in masked.collect() if (r.doc_id or 0) > 100 or r.doc_id is None)
    assert texts == [(0, "staff mail: <email>"), (101, "staff mail: <email>"), (101, "staff mail: <email>"), (102, "in the year room2024b"), (103, None), (104, "")]
    assert find_personal_data(docs.limit(0)).count() == mask_personal_data(docs.limit(0)).count() == 0


def test_contexts_lead_to_digit_groups_and_strings_without_digits(spark):
    # All numbers and names are made up for the test.
    rows = [(k, f"office phone: +44 20 7946 {1000 + k} or chat name: u{k}@site.example then ask for +44 20 7946 {2000 + k}") for k in range(20)]
    rows += [(100, "office phone: 020 7946 0958"), (101, "office phone: (020) 7946-0958 today"), (102, "my chat name: janedoe."), (103, "in 020 7946 0958 janedoe")]
    rows += [(200 + k, f"then ask for {word}") for k, word in enumerate("me us them help more time food water tea milk".split())]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    masked = {r.doc_id: r.text for r in mask_personal_data(docs).where("doc_id >= 100").collect()}
    assert masked == dict(rows[24:]) | {100: "office phone: <phone>", 101: "office phone: <phone> today", 102: "my chat name: <email>.", 103: rows[23][1]}


def test_documents(spark, sf_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    rows = personal_data_query(spark, sf_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        base = plain(texts[r.doc_id])
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(b[3] == k for b in base) for k in FORMS]
        written = [f"{k}:{a}:{b}" for a, _, b, k in base]
        assert r.base_sha256 == hashlib.sha256(",".join(written).encode()).hexdigest()
        assert {*written} <= {*r.spans.split(",")}
