"""Pairs of (job, reference SQL) for the jobs whose result plain SQL can state."""

from __future__ import annotations

from ledgerflow.operators import activity, holdings, positions, requests, validation
from ledgerflow.plans import jobs

PAIRS = {
    "table_scan": (jobs.table_scan, jobs.TABLE_SCAN_SQL),
    "holdings_upsert": (jobs.holdings_upsert, jobs.HOLDINGS_UPSERT_SQL),
    "history_append": (jobs.history_append, jobs.HISTORY_APPEND_SQL),
    "table_reset": (jobs.table_reset, jobs.TABLE_RESET_SQL),
    "holdings_seed": (jobs.holdings_seed, jobs.HOLDINGS_SEED_SQL),
    "settle_resume_after_stop": (jobs.settle_resume_after_stop, jobs.SETTLE_RESUME_STATUS_SQL),
    "current_holdings": (jobs.current_holdings, holdings.CURRENT_HOLDINGS_SQL),
    "holdings_as_of": (jobs.holdings_as_of, holdings.HOLDINGS_AS_OF_SQL),
    "security_totals": (jobs.security_totals, holdings.SECURITY_TOTALS_SQL),
    "ownership_percent": (jobs.ownership_percent, holdings.OWNERSHIP_PERCENT_SQL),
    "top_holders_per_security": (jobs.top_holders_per_security, holdings.TOP_HOLDERS_PER_SECURITY_SQL),
    "dividend_distribution": (jobs.dividend_distribution, holdings.DIVIDEND_DISTRIBUTION_SQL),
    "padded_holders_merge": (jobs.padded_holders_merge, holdings.PADDED_HOLDERS_MERGE_SQL),
    "ledger_convert": (jobs.ledger_convert, jobs.LEDGER_CONVERT_SQL),
    "holder_portfolio": (jobs.holder_portfolio, holdings.HOLDER_PORTFOLIO_SQL),
    "zero_positions": (jobs.zero_positions, holdings.ZERO_POSITIONS_SQL),
    "request_dedupe": (jobs.request_dedupe, requests.REQUEST_DEDUPE_SQL),
    "request_ingest": (jobs.request_ingest, requests.REQUEST_INGEST_SQL),
    "duplicate_requests": (jobs.duplicate_requests, requests.DUPLICATE_REQUESTS_SQL),
    "late_request_report": (jobs.late_request_report, requests.LATE_REQUEST_REPORT_SQL),
    "validate_requests": (jobs.validate_requests, validation.VALIDATE_REQUESTS_SQL),
    "check_percentage": (jobs.check_percentage, validation.CHECK_PERCENTAGE_SQL),
    "check_self_transfer": (jobs.check_self_transfer, validation.CHECK_SELF_TRANSFER_SQL),
    "check_sender_role": (jobs.check_sender_role, validation.CHECK_SENDER_ROLE_SQL),
    "check_receiver_role": (jobs.check_receiver_role, validation.CHECK_RECEIVER_ROLE_SQL),
    "check_sender_holds": (jobs.check_sender_holds, validation.CHECK_SENDER_HOLDS_SQL),
    "check_receiver_new": (jobs.check_receiver_new, validation.CHECK_RECEIVER_NEW_SQL),
    "check_receiver_exists": (jobs.check_receiver_exists, validation.CHECK_RECEIVER_EXISTS_SQL),
    "history_by_role": (jobs.history_by_role, validation.HISTORY_BY_ROLE_SQL),
    "holder_positions": (jobs.holder_positions, validation.HOLDER_POSITIONS_SQL),
    "holder_roles": (jobs.holder_roles, validation.HOLDER_ROLES_SQL),
    "history_role_violations": (jobs.history_role_violations, validation.HISTORY_ROLE_VIOLATIONS_SQL),
    "sender_totals": (jobs.sender_totals, validation.SENDER_TOTALS_SQL),
    "senders_within_budget": (jobs.senders_within_budget, validation.SENDERS_WITHIN_BUDGET_SQL),
    "batch_gate": (jobs.batch_gate, validation.BATCH_GATE_SQL),
    "role_conflicts_in_batch": (jobs.role_conflicts_in_batch, validation.ROLE_CONFLICTS_IN_BATCH_SQL),
    "rejected_requests": (jobs.rejected_requests, validation.REJECTED_REQUESTS_SQL),
    "command_independence_check": (jobs.command_independence_check, validation.COMMAND_INDEPENDENCE_CHECK_SQL),
    "batch_chain_depth": (jobs.batch_chain_depth, validation.BATCH_CHAIN_DEPTH_SQL),
    "transfer_amount": (jobs.transfer_amount, positions.TRANSFER_AMOUNT_SQL),
    "transfer_legs": (jobs.transfer_legs, positions.TRANSFER_LEGS_SQL),
    "legs_union": (jobs.legs_union, positions.LEGS_UNION_SQL),
    "merge_positions": (jobs.merge_positions, positions.MERGE_POSITIONS_SQL),
    "credit_legs": (jobs.credit_legs, positions.CREDIT_LEGS_SQL),
    "sender_positions_join": (jobs.sender_positions_join, positions.SENDER_POSITIONS_JOIN_SQL),
    "sender_debit": (jobs.sender_debit, positions.SENDER_DEBIT_SQL),
    "rejection_summary": (jobs.rejection_summary, activity.REJECTION_SUMMARY_SQL),
    "command_outcomes": (jobs.command_outcomes, activity.COMMAND_OUTCOMES_SQL),
    "daily_request_volume": (jobs.daily_request_volume, activity.DAILY_REQUEST_VOLUME_SQL),
    "sender_activity": (jobs.sender_activity, activity.SENDER_ACTIVITY_SQL),
    "receiver_fan_in": (jobs.receiver_fan_in, activity.RECEIVER_FAN_IN_SQL),
    "transfer_pairs": (jobs.transfer_pairs, activity.TRANSFER_PAIRS_SQL),
    "approx_top_receivers": (jobs.approx_top_receivers, activity.APPROX_TOP_RECEIVERS_SQL),
    "similar_holder_names": (jobs.similar_holder_names, activity.SIMILAR_HOLDER_NAMES_SQL),
}
