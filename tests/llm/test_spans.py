"""Personal data and secrets: places against plain searches of made-up texts."""

import hashlib
import random
import re

from txsentry.llm.personal_data import personal_data_report
from txsentry.llm.secrets import find_secrets, secret_report


def luhn(digits):
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def plain_personal_data(text):
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)}
    return [f"{kind}:{m.start()}:{m.end()}" for kind, (rule, good) in rules.items() for m in re.finditer(rule, text or "") if good(m)]


def plain_secrets(text):
    rules = {
        "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 12),
        "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18), "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 16)}
    found = [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for rank, (kind, (rule, good)) in enumerate(rules.items())
             for m in re.finditer(rule, text or "") if good(m)]
    return [place for *_, place in sorted(found)]


# fragments of made-up addresses, numbers and credentials; none of them is real
PERSONAL = ["ann@mail.example", "@", ".", "a.b", "-", "10.0.0.1", "300.1.1.1", "1.2", "4111 1111 1111 1111", "4111111111111112", "7", "+49 (30) 123456",
            "+", " ", "😀", "é", "\n", "card ", "x"]
SECRETS = ["password", "Api_Key", "TOKEN", "secret", "'", '"', " = ", ": ", "=", "abcdef012345", "AKIAABCDEFGHIJKLMN", "AKIA", "0123456789abcdef",
           "X", " ", "é", "😀", "\n", "user: bob ", "https://host.example:80", "."]


def made_up(fragments, seed):
    rng = random.Random(seed)
    return [(1000 + i, "".join(rng.choices(fragments, k=rng.randint(1, 25)))) for i in range(1500)]


def check(report, rows, plain):
    want = sorted((str(r[0]), hashlib.sha256(",".join(plain(r[1])).encode()).hexdigest()) for r in rows)
    got = report.collect()
    assert sorted((str(r.doc_id), r.base_sha256) for r in got) == want
    texts = dict(r[:2] for r in rows)
    for r in got:
        assert set(plain(texts[r.doc_id])) <= set(r.spans.split(","))


def test_personal_data_equals_plain_searches(documents, odd_rows):
    rows = odd_rows + made_up(PERSONAL, 9)
    check(personal_data_report(documents(rows)), rows, plain_personal_data)


def test_checksums_and_context_decide_on_other_kinds(documents):
    rows = [(1, "my iban is GB82 WEST 1234 5698 7654 32 thanks"), (2, "iban GB83 WEST 1234 5698 7654 32"), (3, "ssn 078-05-1120"), (4, "part 078-05-1120")]
    spans = {r.doc_id: r.spans for r in personal_data_report(documents(rows)).collect()}
    assert spans[1].startswith("iban:11:") and spans[3] == "national_id:4:15"
    assert "iban" not in spans[2] and "national_id" not in spans[4]


def test_secrets_equal_plain_searches(documents, odd_rows):
    rows = odd_rows + made_up(SECRETS, 10)
    rows += rows[-3:]  # repeated rows, with and without secrets
    check(secret_report(documents(rows)), rows, plain_secrets)


def test_weak_parts_need_a_partner(documents):
    key = "aB3" + "dE5fG7hJ9k" * 3 + "LmN2pQ4"  # made up
    rows = [(1, f"user: bob\n{key}"), (2, key), (3, "user: bob"), (4, "user: bob" + " x" * 300 + f" {key}"), (5, f"https://db.example user=bob {key}")]
    kinds = {r.doc_id: [s.kind for s in r.spans] for r in find_secrets(documents(rows)).collect()}
    assert kinds == {1: ["user", "random"], 2: [], 3: [], 4: [], 5: ["endpoint", "user", "random"]}
    assert find_secrets(documents([])).count() == 0


def test_scope_is_measured_between_the_parts(documents):
    token = "token=" + "eyJhbGciOi" * 80  # made up
    rows = [(1, f"{token}\nuser: bob"), (2, f"user: bob\n{token}"), (3, token + " x" * 150 + " user: bob"), (4, token + " x" * 250 + " user: bob"),
            (5, f"user: bob {token} https://db.example")]
    kinds = {r.doc_id: [s.kind for s in r.spans] for r in find_secrets(documents(rows)).collect()}
    assert kinds == {1: ["assign", "user"], 2: ["user", "assign"], 3: ["assign", "user"], 4: ["assign"], 5: ["user", "assign", "endpoint"]}


def test_account_numbers_end_where_their_country_says(documents):
    # published examples of the format, not real accounts
    numbers = ["ES91 2100 0418 4502 0005 1332", "AT61 1904 3002 3457 3201", "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947", "GB82WEST12345698765432"]
    rows = [(i, f"iban {n} BIC CAIXESBB") for i, n in enumerate(numbers)] + [(10, "iban " + " ".join(numbers))]
    spans = {r.doc_id: [s for s in r.spans.split(",") if s.startswith("iban")] for r in personal_data_report(documents(rows)).collect()}
    assert all(spans[i] == [f"iban:5:{5 + len(n)}"] for i, n in enumerate(numbers))
    assert len(spans[10]) == len(numbers)
