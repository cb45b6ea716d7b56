"""Reference implementation that replays the account change log row by row."""

from collections import defaultdict
from types import SimpleNamespace

from tests.support import load_rows

FIELDS = ("account_number", "currency", "balance", "is_active")


def is_valid_change(row) -> bool:
    return row.op in ("insert", "update", "delete") and row.account_id is not None


def build_row_image(account_id: int, values: dict | None) -> dict:
    return {"account_id": account_id} | {
        name: (values or {}).get(name) for name in FIELDS
    }


def replay_changes(input_dir: str) -> SimpleNamespace:
    """Apply committed changes to the accounts snapshot.

    Returns a namespace with:
        accounts: The final row image of each account.
        wrote: The (commit seq, change seq) of the last write to each account.
        history: The applied changes as (change, before image, after image) tuples.
    """
    accounts = {
        row.account_id: build_row_image(row.account_id, vars(row))
        for row in load_rows(input_dir, "bank_accounts")
    }
    pending_changes = defaultdict(list)
    savepoints = {}
    closed_txn_ids = set()
    last_writes = {}
    history = []
    for row in load_rows(input_dir, "account_changes"):
        savepoint_key = row.txn_id, row.savepoint_name
        if row.txn_id in closed_txn_ids:
            continue
        if is_valid_change(row):
            pending_changes[row.txn_id].append(row)
        elif row.op == "savepoint" and row.savepoint_name is not None:
            savepoints[savepoint_key] = row.seq
        elif row.op == "rollback_to" and savepoint_key in savepoints:
            while (
                pending_changes[row.txn_id]
                and pending_changes[row.txn_id][-1].seq > savepoints[savepoint_key]
            ):
                pending_changes[row.txn_id].pop()
        elif row.op in ("commit", "rollback"):
            closed_txn_ids.add(row.txn_id)
            for change in pending_changes[row.txn_id] if row.op == "commit" else ():
                before_image = accounts.pop(change.account_id, None)
                after_image = None
                if change.op != "delete":
                    after_image = accounts[change.account_id] = build_row_image(
                        change.account_id, change.new_row
                    )
                last_writes[change.account_id] = row.seq, change.seq
                if before_image or after_image:
                    history.append((change, before_image, after_image))
    return SimpleNamespace(
        accounts=accounts,
        wrote=defaultdict(lambda: (None, None), last_writes),
        history=history,
    )
