"""Column lists of the complaint tables, used to write the equivalent SQL."""

# Columns of complaints, replica_complaints and claims_db, in table order.
COMPLAINT_COLUMNS = ["id", "file_no", "company", "opened", "closed", "coverage", "sub_coverage", "reason",
                     "sub_reason", "disposition", "conclusion", "recovery", "status", "notes"]
VALUE_COLUMNS = COMPLAINT_COLUMNS[1:]


def listed(cols: list[str], prefix: str = "") -> str:
    return ", ".join(f"{prefix}{c}" for c in cols)


def any_differs(a: str, b: str, cols: list[str]) -> str:
    return " OR ".join(f"{a}.{c} IS DISTINCT FROM {b}.{c}" for c in cols)
