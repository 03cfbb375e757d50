"""Conversation repair against a plain recursion over all edits.  All turns are made up for the tests."""

import hashlib
import random
from functools import lru_cache
from itertools import groupby, product

from braise.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string"


def _best(symbols):
    """(cost, initials) of the cheapest and then ASCII-least edits, by trying all of them from every place."""
    keep = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}

    @lru_cache(None)
    def best(at, last, inserted):
        turn = "a" if last == "u" else "u"
        found = []
        if at == len(symbols) and last in ("", "a"):
            found.append((0, ""))
        if inserted < 3:
            found.append((3, "I", at, turn, inserted + 1))
        if at < len(symbols):
            role, fault = symbols[at]
            found.append((4, "D", at + 1, last, 0))
            if fault != "x":
                found.append((3 + 3 * (fault == "t"), "R", at + 1, turn, 0))
                if (last, role) in keep:
                    found.append((3 * (fault == "t"), "K", at + 1, keep[last, role], 0))
        options = [f if len(f) == 2 else (f[0] + (rest := best(*f[2:]))[0], f[1] + rest[1]) for f in found]
        return min(options, default=(10 ** 6, ""))

    return best(0, "", 0)


def _runs(symbols):
    return [(s, len(list(same))) for s, same in groupby(symbols)]


def test_edits_are_the_cheapest_and_least():
    rng = random.Random(4)
    alphabet = ["".join(s) for s in product("sua-", ".tx")]
    cases = [list(c) for n in range(3) for c in product(alphabet, repeat=n)]
    cases += [[s for _ in range(rng.randint(1, 5)) for s in [rng.choice(alphabet)] * rng.choice([1, 1, 2, 9])] for _ in range(800)]
    for symbols in cases:
        assert repair.cheapest_edits(_runs(symbols)) == _best(tuple(symbols)), symbols
    assert repair.cheapest_edits([("u.", 100_000)]) == (150_000, "KR" * 50_000)


def _expected(rows):
    """The repaired text and the report of one conversation, row by row."""
    rows = sorted(((t is not None, t or 0), " " if r is None else r, hashlib.md5((" " if x is None else x).encode()).digest(), " " if x is None else x) for t, r, x in rows)
    seen, symbols, faults = set(), [], []
    for _, role, _, text in rows:
        words = text.strip(" \t\n\x0b\x0c\r")
        fault = "b" if not words else "d" if (role, text) in seen else "t" if words[-1] not in ".!?" else "."
        seen.add((role, text))
        faults.append(fault)
        symbols.append((role[0] if role[:1] in {"s", "u", "a"} else "-") + {"b": "x", "d": "x"}.get(fault, fault))
    turns = {t for (known, t), *_ in rows if known}
    cost, audit = _best(tuple(symbols))
    out, left, last = [], iter(rows), ""
    for edit in audit:
        row = next(left) if edit != "I" else None
        if edit != "D":
            name = row[1] if edit == "K" else "assistant" if last == "u" else "user"
            out.append(f"{name}:{row[3] if row else ''}")
            last = name[0]
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(symbols, symbols[1:]))
    return ((max(turns) - min(turns) + 1 - len(turns) if turns else 0), faults.count("b"), faults.count("d"), faults.count("t"),
            illegal, cost, audit), "\n".join(out)


def test_conversations_equal_a_plain_repair(spark, monkeypatch):
    rng = random.Random(9)
    texts = ["Yes.", "No!", "Well?", "cut off", "", " \n", None, "Ok. \n", "É", "a. "]
    talks = {i: [(rng.choice([None, *range(6)]), rng.choice(["user", "assistant", "system", None, "", "tool"]), rng.choice(texts))
                 for _ in range(rng.randint(1, 9))] for i in range(60)}
    talks[100] = [(i, "user" if i % 2 else "assistant", f"Turn {i} of a long talk.") for i in range(120)]
    talks[101] = [(0, "user", "The same.")] * 90 + [(1, "assistant", "Long " * 100_000)]
    talks[None] = [(None, "user", "Hm."), (None, "user", "Hm."), (3, "assistant", None)]
    monkeypatch.setattr(repair, "PIECE_RUNS", 7)
    rows = [(i, *r, 1) for i, talk in talks.items() for r in talk]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA + ", cost long").repartition(4)
    repairs = repair.repair_conversations(turns).persist()
    digests = {r["conv_id"]: r["repaired_sha256"] for r in repair.repaired_digests(turns, repairs).collect()}
    lines = {}
    for r in sorted(repair.repaired_turns(turns, repairs).collect(), key=lambda r: r["place"]):
        lines.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    found = {r["conv_id"]: tuple(r)[1:] for r in repairs.collect()}
    assert found.keys() == digests.keys() == talks.keys()
    for i, talk in talks.items():
        report, text = _expected(talk)
        assert found[i] == report, i
        assert digests[i] == hashlib.sha256(text.encode()).hexdigest()
        assert "\n".join(lines.get(i, [])) == text


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    repairs = repair.repair_conversations(none)
    assert repairs.count() == repair.repaired_digests(none, repairs).count() == repair.repaired_turns(none, repairs).count() == 0
