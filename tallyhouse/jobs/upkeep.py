"""Jobs that apply account and fraud rules to stored tables and change feeds."""

from pyspark.sql import SparkSession

from tallyhouse.operators import card_feed, onboarding
from tallyhouse.operators.rules import accounts, fraud
from tallyhouse.plans.workspace import materialize
from tallyhouse.policy import DEFAULT_POLICY, Policy
from tallyhouse.sources.bank import Bank, Changes
from tallyhouse.sources.run import Run


def ledger_rules_backfill(
    spark: SparkSession,
    source: str,
    output: str,
    policy: Policy = DEFAULT_POLICY,
    rules: tuple[str, ...] = fraud.ALL_RULES,
) -> Bank:
    """Run fraud rules over the full ledger and write the resulting flags, cases, blocks and logs.

    ``rule_hits`` stores the per-rule results for rows that violate at least one rule.
    """
    run = Run(spark, source, output)
    sorted_rules = sorted(rules)
    run.step(
        "judge",
        lambda bank: fraud.evaluate_ledger(bank, policy, rules),
        sorted_rules,
        visible=False,
    )
    return run.step(
        "act_on_hits", lambda bank: fraud.act_on_hits(bank, rules), sorted_rules
    )


def merge_card_changes(
    spark: SparkSession,
    source: str,
    output: str,
    policy: Policy = DEFAULT_POLICY,
    feeds: str | None = None,
) -> Bank:
    """Merge the change feed into ``cards``, applying the limit, total balance and VIP rules."""

    def merge(bank: Bank) -> Changes:
        return card_feed.apply_card_changes(bank, bank.pending("card_changes"), policy)

    return Run(spark, source, output, feeds).step("merge_card_changes", merge)


def refresh_totals(
    spark: SparkSession, source: str, output: str, feeds: str | None = None
) -> Bank:
    """Recompute cached total balances for customers affected by the card change feed.

    The ``cards`` table is not modified. New values are recorded in ``refreshed_totals``.
    """

    def refresh(bank: Bank) -> Changes:
        changes = bank.pending("card_changes")
        affected_owners = card_feed.get_affected_owners(bank.cards, changes)
        cards = card_feed.merged_cards(bank.cards, changes)
        totals = materialize(accounts.compute_owner_totals(cards, affected_owners))
        return Changes(
            replace={
                "bank_users": accounts.refresh_totals(bank.users, totals),
                "refreshed_totals": totals.select("user_id", "new_total"),
            }
        )

    return Run(spark, source, output, feeds).step("refresh_totals", refresh)


def promote_vips(
    spark: SparkSession, source: str, output: str, policy: Policy = DEFAULT_POLICY
) -> Bank:
    """Promote customers with a qualifying cached total to VIP, with one record per customer."""

    def promote(bank: Bank) -> Changes:
        promotions = accounts.promote_vips(
            bank.users, bank.or_empty("vip_users"), policy
        )
        return accounts.record_promotions(promotions)

    return Run(spark, source, output).step("promote_vips", promote)


def block_over_limit(spark: SparkSession, source: str, output: str) -> Bank:
    """Block every card whose balance exceeds its limit."""

    def block_cards(bank: Bank) -> Changes:
        return Changes(replace={"cards": accounts.block_over_limit(bank.cards)})

    return Run(spark, source, output).step("block_over_limit", block_cards)


def onboard_customers(
    spark: SparkSession,
    source: str,
    output: str,
    policy: Policy = DEFAULT_POLICY,
    feeds: str | None = None,
) -> Bank:
    """Create customers and cards from pending applications and quarantine the rejected ones."""

    def onboard(bank: Bank) -> Changes:
        return onboarding.onboard_customers(bank, bank.pending("signups"), policy)

    return Run(spark, source, output, feeds).step("onboard_customers", onboard)
