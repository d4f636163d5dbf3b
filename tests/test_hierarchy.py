"""Manager walks over a made-up organisation with a cycle, a self-manager and an unknown manager."""

from __future__ import annotations

from tidemark.plans import organisation

# employee -> manager; made up for the test.
LINKS = {
    "A": "B", "B": "C", "C": "A",  # a cycle of three
    "D": "A",                     # leads into the cycle
    "E": "E",                     # manages itself
    "F": "G",                     # G is not an employee
    "H": None, "I": "H", "J": "I",
}


def employees(spark):
    return spark.createDataFrame(list(LINKS.items()), "employee_id string, manager_id string")


def test_chain_cycles_and_subtrees(spark):
    walks = organisation.manager_walks(employees(spark)).cache()
    chain = {r.employee_id: (r.depth, r.top_manager_id, r.in_cycle) for r in organisation.management_chain(walks).collect()}
    assert chain["H"] == (0, "H", False)
    assert chain["J"] == (2, "H", False)
    assert chain["F"] == (0, "F", False)
    for e in "ABCDE":
        assert chain[e] == (None, None, True)
    cycles = {r.employee_id: (r.cycle_id, r.cycle_length) for r in organisation.check_manager_cycles(walks).collect()}
    assert cycles == {"A": ("A", 3), "B": ("A", 3), "C": ("A", 3), "E": ("E", 1)}
    fact = spark.createDataFrame(
        [("C1", "J", "approved", 10), ("C2", "D", "paid", 5), ("C3", "X", "paid", 7), ("C4", "H", "draft", 100)],
        "claim_id string, employee_id string, latest_status string, total_amount int",
    ).selectExpr("claim_id", "employee_id", "latest_status", "cast(total_amount as decimal(20,2)) as total_amount")
    trees = {r.employee_id: (r.team_size, float(r.spend)) for r in organisation.spend_by_management_subtree(walks, fact).collect()}
    assert trees["H"] == (3, 10.0)
    assert trees["A"] == (4, 5.0)
    assert trees["E"] == (1, 0.0)
    assert len(trees) == len(LINKS)
