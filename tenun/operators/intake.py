"""Invoice intake: submitted forms become invoice headers and contract links.

The steps follow the invoice form: normalize the submission (trim, blanks to
null, defaults where absent), pin the exchange-rate quote of the invoice day,
check the form's rules, number the accepted invoices gap-free in the INV-
series, insert them after the largest id and link their picked contracts.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenun.operators import changes, invoices, quality, rates


@dataclass
class IntakeResult:
    invoices: DataFrame   # the new invoices snapshot (existing rows plus accepted ones)
    links: DataFrame      # link rows of the accepted invoices
    rejected: DataFrame   # submissions that failed a rule, with ``error``
    accepted: DataFrame   # accepted submissions with their new id and number


def invoice_intake(current: DataFrame, submissions: DataFrame, contracts: DataFrame,
                   rate_quotes: DataFrame, now: dt.datetime, submission_key: str = "submission_id",
                   prefix: str = "INV-", width: int = 9) -> IntakeResult:
    """Create invoices from submitted forms.

    ``submissions`` carries the invoice columns a form sends (no ``id``,
    ``invoice_no`` or ``rate_id``) plus a unique ``submission_key`` that
    orders them.
    """
    columns = [c for c in current.columns if c not in ("id", "invoice_no", "rate_id")]
    raw = submissions.select(
        submission_key,
        *[F.col(c) if c in submissions.columns else F.lit(None).cast(current.schema[c].dataType).alias(c)
          for c in columns],
    )
    typed = quality.normalize(raw, "invoices", {"invoice_date": now.date()})
    pinned = rates.rate_on_date(typed, rate_quotes, "invoice_date").drop("rate_day", "sell_rate")
    # The number is assigned by the system, so it is present when the rules run.
    checked = quality.validate_invoices(pinned.withColumn("invoice_no", F.lit(prefix)), rate_quotes)
    accepted, rejected = quality.split_checked(checked)
    numbered = changes.assign_numbers(
        current, accepted.drop("invoice_no"), [submission_key], "invoice_no", prefix, width, "invoice_no"
    )
    start = changes.max_id(current)
    with_ids = changes.insert_rows(current, numbered, now, [submission_key])
    new_rows = with_ids.filter(F.col("id") > F.lit(start))
    links = invoices.link_invoice_contracts(new_rows, contracts)
    accepted_out = numbered.select(submission_key, "invoice_no").join(
        new_rows.select("id", "invoice_no", "rate_id"), "invoice_no"
    )
    return IntakeResult(with_ids, links, rejected, accepted_out)
