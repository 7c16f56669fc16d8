"""Replay the money and service request feeds together in chronological order."""

from pyspark.sql import DataFrame

from tallyhouse.operators.services import blocks, cashback, estates, loans, statuses
from tallyhouse.operators.settlement.legs import Batch
from tallyhouse.operators.settlement.requests import money_outcomes, settle_and_post
from tallyhouse.operators.settlement.screening import screen_money_requests
from tallyhouse.plans.ordered import Timelines, running_last
from tallyhouse.plans.relations import union_by_name
from tallyhouse.plans.workspace import run_concurrently, materialize
from tallyhouse.policy import DEFAULT_POLICY, Policy
from tallyhouse.sources.bank import Bank, Changes

SERVICE_TYPES = ("block", "loan", "estate", "cashback", "status")


def replay_pending(bank: Bank, policy: Policy = DEFAULT_POLICY) -> Changes:
    """Run :func:`replay_requests` on all requests that have no outcome yet."""
    money_requests = bank.pending("money_requests")
    service_requests = bank.pending("service_requests")
    return replay_requests(bank, money_requests, service_requests, policy)


def replay_requests(
    bank: Bank,
    money_requests: DataFrame,
    service_requests: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> Changes:
    """Apply requests in ``requested_at`` order, so each sees the effects of all earlier ones.

    Ties are broken by feed (money requests first), then by ``seq``. One-time codes are not
    checked. Claims and status updates can only reference stored transactions, because new ones
    have no known ids yet. Service requests of an unknown type are rejected.
    """
    service_requests = materialize(service_requests)
    by_type = {
        name: service_requests.filter(f"request_type = '{name}'")
        for name in SERVICE_TYPES
    }

    def settle_in_order() -> tuple[DataFrame, Changes]:
        claims = cashback.with_transactions(by_type["cashback"], bank)
        service_operations = union_by_name(
            blocks.validate_block_requests(by_type["block"], bank.cards),
            loans.validate_loan_requests(by_type["loan"], bank.cards, policy),
            estates.validate_estate_requests(by_type["estate"], bank.users, bank.cards),
            cashback.validate_claims(
                _with_status_as_of_claim(claims, by_type["status"]), bank.cards
            ),
        )
        operations = union_by_name(
            screen_money_requests(money_requests, bank.cards).selectExpr(
                "*", "false AS is_service"
            ),
            service_operations.selectExpr("*", "true AS is_service"),
        )
        batch = Batch.of(operations, ("requested_at", "is_service", "seq"))
        return settle_and_post(bank, batch, policy)

    (outcomes, settlement_changes), status_changes = run_concurrently(
        bank.spark,
        settle_in_order,
        lambda: statuses.apply_status_updates(bank, by_type["status"]),
    )
    processed_services = outcomes.filter("is_service").selectExpr(
        "*", "coalesce(moved, 0) AS credit"
    )
    invalid_type_outcomes = service_requests.filter(
        f"request_type NOT IN {SERVICE_TYPES}"
    ).selectExpr(
        "seq",
        "requested_at",
        "request_type AS action",
        "false AS accepted",
        "'invalid_type' AS reason",
    )
    service_outcomes = union_by_name(
        processed_services.filter("action <> 'cashback'"),
        cashback.mark_duplicate_claims(
            processed_services.filter("action = 'cashback'")
        ),
        invalid_type_outcomes,
    )
    return (
        settlement_changes
        + status_changes
        + money_outcomes(outcomes.filter("NOT is_service"))
        + blocks.build_block_records(by_type["block"])
        + loans.build_loan_records(bank, processed_services)
        + estates.build_estate_records(processed_services)
        + cashback.build_cashback_records(processed_services)
        + Changes(append={"service_outcomes": service_outcomes})
    )


def _with_status_as_of_claim(
    claims: DataFrame, status_requests: DataFrame
) -> DataFrame:
    """Replace each claim's stored ``status`` with its transaction's status as of the claim."""
    status_updates = status_requests.selectExpr(
        "seq", "requested_at", "transaction_id", "struct(new_status) AS written"
    )
    events = materialize(union_by_name(claims, status_updates))
    transaction_timelines = Timelines.of(
        events, ["transaction_id"], ["requested_at", "seq"]
    )
    forward_filled = transaction_timelines.running(
        last_written=running_last("written")
    ).rows
    return forward_filled.filter("written IS NULL").selectExpr(
        "* EXCEPT (status, written, last_written)",
        "IF(last_written IS NULL, status, last_written.new_status) AS status",
    )
