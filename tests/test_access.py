"""Check role memberships and effective privileges against a breadth-first search from each grantee."""

from collections import defaultdict

from tallyhouse.plans import access
from tests.models.values import parse_object
from tests.support import assert_rows_equal, load_rows


def compute_roles_and_privileges(input_dir: str) -> tuple[dict, dict]:
    roles = defaultdict(set)
    privileges = defaultdict(set)
    for row in load_rows(input_dir, "audit_log"):
        if row.table_name == "role_grants" and row.action in ("INSERT", "DELETE"):
            is_grant = row.action == "INSERT"
            row_image = (
                parse_object(row.new_values if is_grant else row.old_values) or {}
            )
            string_fields = {
                key: value for key, value in row_image.items() if type(value) is str
            }
            apply_change = set.update if is_grant else set.difference_update
            if {"grantee", "role"} <= string_fields.keys():
                apply_change(roles[string_fields["grantee"]], [string_fields["role"]])
            elif {"grantee", "object", "privilege"} <= string_fields.keys():
                expanded_privileges = (
                    ["SELECT", "INSERT", "UPDATE", "DELETE"]
                    if string_fields["privilege"] == "ALL"
                    else [string_fields["privilege"]]
                )
                apply_change(
                    privileges[string_fields["grantee"]],
                    [
                        (string_fields["object"], privilege)
                        for privilege in expanded_privileges
                    ],
                )
    return dict(roles), dict(privileges)


def compute_role_distances(roles: dict, grantee: str) -> dict[str, int]:
    distances, queue = {grantee: 0}, [grantee]
    for member in queue:
        for role in roles.get(member, set()) - distances.keys():
            distances[role] = distances[member] + 1
            queue.append(role)
    return distances


def test_role_closure(spark, input_dir):
    roles, _ = compute_roles_and_privileges(input_dir)
    expected = [
        (grantee, role, distance)
        for grantee in roles
        for role, distance in compute_role_distances(roles, grantee).items()
        if distance
    ]
    assert_rows_equal(access.role_membership_closure(spark, input_dir), expected)


def test_effective_privileges(spark, input_dir):
    roles, privileges = compute_roles_and_privileges(input_dir)
    min_distances = {}
    for grantee in roles.keys() | privileges.keys():
        for holder, distance in compute_role_distances(roles, grantee).items():
            for privilege in privileges.get(holder, ()):
                min_distances.setdefault((grantee, *privilege), distance)
    assert_rows_equal(
        access.effective_privileges(spark, input_dir),
        [(*key, distance) for key, distance in min_distances.items()],
    )
