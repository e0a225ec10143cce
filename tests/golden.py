"""Golden dataset of 18 synthetic hires with hand-calculated expected reports."""

from starload.plans.model import Star
from tests.support import HIRES_DDL

DEPARTMENTS = [(1, "Audit"), (2, "Billing"), (3, "Cargo"), (4, "Design"), (5, "Export")]
JOBS = [(1, "Clerk"), (2, "Planner")]
HIRES = [
    ("1", "p1", "2021-01-01T00:00:00Z", "1", "1"),
    ("2", "p2", "2021-03-31T23:59:59Z", "1", "1"),
    ("3", "p3", "2021-04-01T00:00:00Z", "1.0", "2.0"),
    ("4", "", "2021-12-31T23:59:59Z", "1", "2"),
    ("5", "p5", "2021-07-01T00:00:00Z", "2", "1"),
    ("6", "p6", "2021-09-30T23:59:59Z", "2.7", "1"),
    ("7", "p7", "2021-10-01T00:00:00Z", "2", "2"),
    ("8", "p8", "2021-03-14T02:30:00Z", "3", "1"),
    ("9", "p9", "2021-06-30T23:59:59Z", "3", "1"),
    ("10", "p10", "2021-8-8T8:8:8Z", "4", "2"),
    ("11", "p11", "2020-12-31T23:59:59Z", "5", "1"),
    ("12", "p12", "2022-01-01T00:00:00Z", "5", "1"),
    ("13", "p13", "", "1", "1"),
    ("14", "p14", None, "1", "1"),
    ("15", "p15", "2021-05-05T12:00:00Z", "", "1"),
    ("16", "p16", "2021-05-05T12:00:00Z", "3", None),
    ("17", "p17", "2021-05-05T12:00:00Z", "99", "1"),
    ("18", "p18", "2021-05-05T12:00:00Z", "3", "1.5"),
]

EXPECTED_QUARTERLY = [
    ("Audit", "Clerk", 2, 0, 0, 0),
    ("Audit", "Planner", 0, 1, 0, 1),
    ("Billing", "Clerk", 0, 0, 2, 0),
    ("Billing", "Planner", 0, 0, 0, 1),
    ("Cargo", "Clerk", 1, 1, 0, 0),
    ("Design", "Planner", 0, 0, 1, 0),
]
# The totals are 4, 3, 2 and 1. Their mean of 2.5 gives a threshold of 2, so Billing is above it.
EXPECTED_ABOVE_MEAN = [(1, "Audit", 4), (2, "Billing", 3)]


def star(frame, hires=HIRES, departments=DEPARTMENTS, jobs=JOBS):
    return Star(
        frame(HIRES_DDL, hires),
        frame("id long, department string", departments),
        frame("id long, job string", jobs),
    )


def make_hires(*departments, job="1", time="2021-05-05T12:00:00Z"):
    return [("1", "p", time, str(department), job) for department in departments]
