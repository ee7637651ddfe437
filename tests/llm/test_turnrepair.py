import hashlib
import itertools
import random

from hotfeed.llm import turnrepair

# Made up: every conversation in this file.
SCHEMA = "conv_id long, turn long, role string, text string"


def sound(roles):
    rest = roles[1:] if roles[:1] == "s" else roles
    return not roles or rest != "" and rest == "ua" * (len(rest) // 2)


def plain(turns, most):
    """Least cost and first audit over all series of edits with at most ``most`` insertions."""
    best = None
    for ops in itertools.product("DKRr", repeat=len(turns)):
        for gaps in itertools.product(range(most + 1), repeat=len(turns) + 1):
            if sum(gaps) > most:
                continue
            for new in itertools.product("ua", repeat=sum(gaps)):
                new, cost, roles, audit = list(new), 5 * sum(gaps), "", ""
                for k, (op, (role, fault)) in enumerate(zip([*ops, None], [*turns, (None, None)])):
                    for _ in range(gaps[k]):
                        roles, audit = roles + new.pop(0), audit + "I"
                    if op is None:
                        continue
                    cost += {"D": 2, "K": 0, "R": 1, "r": 1}[op] + (5 if fault == 3 and op != "D" else 0)
                    if fault in (1, 2) and op != "D":
                        cost += 10**6
                    roles += {"D": "", "K": role, "R": "u", "r": "a"}[op]
                    audit += op.upper()
                if sound(roles):
                    best = min(best or (10**9, ""), (cost, audit))
    return best


def test_edits_equal_brute_force():
    rng = random.Random(4)
    for n in (0, 1, 2, 3, 4):
        for _ in range(1 if not n else 25):
            turns = [(rng.choice("suuaat"), rng.choice((0, 0, 0, 1, 2, 3))) for _ in range(n)]
            assert turnrepair.cheapest_edits("".join(f"{r}{f}" for r, f in turns)) == plain(turns, 2), turns


def forward_only(turns):
    """Least (cost, audit) by going through the turns once, with the audit kept whole."""
    at = {0: (0, "")}
    n = len(turns) // 2
    for i in range(n + 1):
        for _ in range(3):
            for before, (cost, audit) in list(at.items()):
                new = turnrepair.DUE[before]
                at[new] = min(at.get(new, (10**9, "")), (cost + 5, audit + "I"))
        if i < n:
            after = {}
            for before, (cost, audit) in at.items():
                for letter, more, j, role in turnrepair.edits(turns, i, before):
                    if j > i:
                        after[role] = min(after.get(role, (10**9, "")), (cost + more, audit + letter))
            at = after
    return min(v for k, v in at.items() if k in (0, 3))


def test_long_conversations():
    rng = random.Random(5)
    for n in (30, 300, 3000):
        turns = "".join(rng.choice("suuaat") + rng.choice("000123") for _ in range(n))
        assert turnrepair.cheapest_edits(turns) == forward_only(turns)
    assert turnrepair.cheapest_edits("u0a0" * 20_000) == (0, "K" * 40_000)


def digest(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_repairs(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
            (2, 3, "user", "One?"), (2, 3, "user", "One?"), (2, 7, "user", "Two."), (2, None, "assistant", " "),
            (3, 1, None, None), (4, None, "user", "No end"), (4, None, "assistant", "é."),
            (5, 2, "assistant", "Late."), (5, 1, "tool", "Ü!\n"), (None, 1, "user", "Alone."), (6, 0, "user", "A."), (6, 1, "user", "B.")]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS fault", "1 AS place", "'y' AS audit")
    got = {r.conv_id: tuple(r)[1:] for r in turnrepair.conversation_repairs(df).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hi!", "assistant:Hello.")),
        2: (3, 1, 1, 0, 2, 5, "DKDR", digest("user:One?", "assistant:Two.")),
        3: (0, 1, 0, 0, 0, 2, "D", digest("")),
        4: (0, 0, 0, 1, 0, 4, "DD", digest("")),
        5: (0, 0, 0, 0, 1, 1, "RK", digest("user:Ü!\n", "assistant:Late.")),
        6: (0, 0, 0, 0, 1, 1, "KR", digest("user:A.", "assistant:B.")),
        None: (0, 0, 0, 0, 0, 2, "D", digest("")),
    }


def test_insertions_and_one_large_conversation(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(25_000) if i != 12_000] + [(2, 0, "user", "A."), (2, 1, "assistant", "B.")]
    turns = turnrepair.with_faults(spark.createDataFrame(rows, SCHEMA))
    plans = turnrepair.repair_plans(turns)
    left = turnrepair.repaired_turns(turns, plans).where("conv_id = 1").orderBy("place").collect()
    assert len(left) % 2 == 0 and all(r.role == ("user", "assistant")[r.place % 2] for r in left)
    assert plans.where("conv_id = 1").first().cost == 2
    assert turnrepair.conversation_repairs(spark.createDataFrame([], SCHEMA)).collect() == []
