"""Reference implementation that processes bank payment requests sequentially."""

from collections import Counter, defaultdict
from decimal import Decimal
from types import SimpleNamespace

from tests.models.values import (
    HIGH_PRECISION_CONTEXT,
    CastError,
    fit,
    try_cast_field,
    try_parse_json,
    round_half_up,
)
from tests.support import load_rows

SUCCESS_CODE = "00000"


class SerialBank:
    def __init__(self, folder: str):
        self.requests = load_rows(folder, "payment_requests")
        customers = {
            customer.customer_id: customer
            for customer in load_rows(folder, "bank_customers")
        }
        self.accounts = {
            account.account_number: account
            for account in load_rows(folder, "bank_accounts")
        }
        self.payees = {}
        for account in self.accounts.values():
            account.owner = customers.get(account.customer_id)
            account.opening, account.debited, account.credited = account.balance, 0, 0
            if account.owner and account.is_active:
                self.payees.setdefault(account.owner.tin, account)
        self.quotes = defaultdict(list)
        for quote in load_rows(folder, "exchange_rates"):
            self.quotes[quote.from_currency, quote.to_currency].append(quote)
        ledger = load_rows(folder, "bank_transactions")
        self.last_transaction_id = ledger[-1].transaction_id if ledger else 0
        self.used = Counter()
        for row in ledger:
            if (row.type, row.status) == ("transfer", "completed") and row.created_at:
                self.used[row.from_account_id, row.created_at.date()] += row.amount_kzt

    def run(self, *kinds: str) -> list[SimpleNamespace]:
        """Process and return the requests of the given kinds, storing each result on its request."""
        selected_requests = [
            request for request in self.requests if request.kind in kinds
        ]
        for request in selected_requests:
            request.code = (
                self.transfer(request)
                if request.kind == "transfer"
                else self.payroll(request)
            )
        return selected_requests

    def rate(self, from_currency, to_currency, as_of):
        if from_currency is not None and from_currency == to_currency:
            return Decimal(1)
        valid_quotes = [
            q
            for q in self.quotes[from_currency, to_currency]
            if q.valid_from <= as_of and (not q.valid_to or q.valid_to > as_of)
        ]
        return (
            max(valid_quotes, key=lambda quote: quote.valid_from).rate
            if valid_quotes
            else None
        )

    def transfer(self, request) -> str:
        request.amount_kzt = request.credited = request.sender_balance = None
        amount = request.amount
        requested_at = request.requested_at
        sender = self.accounts.get(request.from_account_number)
        receiver = self.accounts.get(request.to_account_number)
        if amount is None or amount <= 0:
            return "BADAM"
        if error_code := _check_account_status(sender, receiver):
            return error_code
        if (
            None not in (request.currency, sender.currency)
            and request.currency != sender.currency
        ):
            return "CURMM"
        if sender.balance is not None and sender.balance < amount:
            return "INSUB"
        if (base_rate := self.rate(request.currency, "KZT", requested_at)) is None:
            return "EXCNF"
        amount_kzt = _convert_amount(amount, base_rate)
        daily_limit = sender.owner.daily_limit_kzt
        if (
            daily_limit is not None
            and self.used[sender.account_id, requested_at.date()] + amount_kzt
            > daily_limit
        ):
            return "LIMEX"
        if (
            rate := self.rate(sender.currency, receiver.currency, requested_at)
        ) is None:
            leg_rates = self.rate(sender.currency, "KZT", requested_at), self.rate(
                "KZT", receiver.currency, requested_at
            )
            if None in leg_rates:
                return "EXCNF"
            rate = round_half_up(leg_rates[0] * leg_rates[1], 6)
        request.amount_kzt, request.credited, request.base_rate = (
            amount_kzt,
            _convert_amount(amount, rate),
            base_rate,
        )
        self.move(sender, receiver, amount, request.credited)
        self.used[sender.account_id, requested_at.date()] += amount_kzt
        request.sender, request.receiver, request.sender_balance = (
            sender,
            receiver,
            sender.balance,
        )
        return SUCCESS_CODE

    def payroll(self, request) -> str:
        request.total, request.paid, request.failed = None, [], []
        company_account = self.accounts.get(request.from_account_number)
        if error_code := _check_account_status(company_account):
            return error_code
        if (items := self.items(request)) is None:
            return "BADJS"
        request.total = sum(item.amount or 0 for item in items)
        if (
            company_account.balance is not None
            and company_account.balance < request.total
        ):
            return "INSUB"
        for item in items:
            (request.paid if item.code == SUCCESS_CODE else request.failed).append(item)
            if item.code == SUCCESS_CODE:
                self.move(company_account, item.payee, item.amount, item.credited)
                self.used[
                    company_account.account_id, request.requested_at.date()
                ] += item.amount_kzt
        return SUCCESS_CODE

    def items(self, request) -> list[SimpleNamespace] | None:
        company_account = self.accounts.get(request.from_account_number)
        payload = try_parse_json(request.payments_json)
        if (
            company_account is None
            or not isinstance(payload, list)
            or not all(isinstance(item, dict) for item in payload)
        ):
            return None
        try:
            return [
                self._item(request, company_account, item_number, item)
                for item_number, item in enumerate(payload, 1)
            ]
        except CastError:
            return None

    def guarded(self) -> list[tuple]:
        decisions = []
        for request in self._positive_transfers():
            sender, receiver = map(
                self.accounts.get,
                (request.from_account_number, request.to_account_number),
            )
            if (
                sender
                and receiver
                and sender.currency is not None
                and sender.currency == receiver.currency
            ):
                has_sufficient_funds = (
                    sender.balance is not None and sender.balance >= request.amount
                )
                if has_sufficient_funds:
                    self.move(sender, receiver, request.amount, request.amount)
                decisions.append(
                    (request.request_id, has_sufficient_funds, sender.balance)
                )
        return decisions

    def limit_decisions(self) -> list[tuple]:
        daily_totals, decisions = Counter(), []
        for request in self._positive_transfers():
            sender = self.accounts.get(request.from_account_number)
            rate = self.rate(request.currency, "KZT", request.requested_at)
            if sender and sender.owner and rate is not None:
                account_day = (sender.account_id, request.requested_at.date())
                amount_kzt = _convert_amount(request.amount, rate)
                accepted = (
                    sender.owner.daily_limit_kzt is None
                    or daily_totals[account_day] + amount_kzt
                    <= sender.owner.daily_limit_kzt
                )
                daily_totals[account_day] += amount_kzt if accepted else 0
                decisions.append(
                    (
                        request.request_id,
                        sender.account_id,
                        amount_kzt,
                        accepted,
                        daily_totals[account_day],
                    )
                )
        return decisions

    def move(self, sender, receiver, debit_amount, credit_amount) -> None:
        sender.debited += debit_amount
        receiver.credited += credit_amount
        for account, delta in ((sender, -debit_amount), (receiver, credit_amount)):
            if account.balance is not None:
                account.balance += delta

    def _positive_transfers(self) -> list[SimpleNamespace]:
        return [
            request
            for request in self.requests
            if request.kind == "transfer" and (request.amount or 0) > 0
        ]

    def _item(
        self, request, company_account, item_number: int, fields: dict
    ) -> SimpleNamespace:
        iin = try_cast_field(fields, "iin", "string")
        amount = fit(fields.get("amount"), "decimal(15,2)")
        payee = self.payees.get(iin)
        item = SimpleNamespace(
            number=item_number,
            iin=iin,
            amount=amount,
            payee=payee,
            credited=None,
            amount_kzt=None,
        )
        target_currencies = (payee and payee.currency, "KZT")
        rates = [
            self.rate(company_account.currency, currency, request.requested_at)
            for currency in target_currencies
        ]
        if payee is None:
            item.code = "EMP001"
        elif payee.owner.status not in ("active", None):
            item.code = "EMP002"
        elif None in rates:
            item.code = "EXC001"
        elif amount is None or amount <= 0:
            item.code = "BADAM"
        else:
            item.code, item.credited, item.amount_kzt = SUCCESS_CODE, *(
                _convert_amount(amount, rate) for rate in rates
            )
        return item


def _check_account_status(*accounts) -> str | None:
    if any(account is None or account.owner is None for account in accounts):
        return "ACCNF"
    if any(account.is_active is False for account in accounts):
        return "ACCIN"
    if any(account.owner.status not in ("active", None) for account in accounts):
        return "CUSBL"
    return None


def _convert_amount(amount: Decimal, rate: Decimal) -> Decimal:
    return round_half_up(HIGH_PRECISION_CONTEXT.multiply(amount, rate))
