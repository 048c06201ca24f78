"""Every query as a function of (spark, data_dir).

``data_dir`` is a folder holding one Parquet file per table
(``<data_dir>/<table>.parquet``).  Each function reads the tables it needs with
their declared schemas and returns a lazy DataFrame.  Jobs that write (loads,
rewrites, guarded writes, streams) place their output in a fresh folder under
the session's ``spark.checkpoint.dir`` and return a DataFrame over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthline.functions.derived import with_email_address as add_email_address
from hearthline.operators import changes, cluster, fit, graph, matching, rules, writes
from hearthline.plans import claims as pc
from hearthline.plans import (bundles, columns, coverages, customers, houses, journal, payments, policies, quality, rates,
                              reports, retention)
from hearthline.session import ensure_checkpoint_dir, work_dir
from hearthline.sources import files, identity, loader, views
from hearthline.sources.tables import TABLES, Tables
from hearthline.streaming import claims as stream_claims
from hearthline.streaming import payments as stream_payments
from hearthline.streaming import sinks, unpaid


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


# Reports ---------------------------------------------------------------------

def customer_source_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per acquisition channel and their share of all customers."""
    t = _t(spark, data_dir)
    return reports.customer_source_share(t.customer_info, t.customer_source)


def replacement_cost_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean replacement cost by build year (rows) and condition level (columns), as text."""
    return reports.replacement_cost_pivot(_t(spark, data_dir).house_info)


# Computed columns ------------------------------------------------------------

def with_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """customer_id, birth_date and age in years of 8766 hours as of ``as_of``."""
    return customers.customer_ages(_t(spark, data_dir).customer_info)


def with_email_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """customer_id and the customer's address in the e-mail directory ('' when it has none)."""
    t = _t(spark, data_dir)
    return add_email_address(t.customer_info.select("customer_id"), t.email_directory)


def with_possession_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """house_id and the summed value of the house's valuables (0 when none)."""
    t = _t(spark, data_dir)
    return columns.possession_value(t.house_info, t.internal_possession)


def with_crime_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """address_id, zipcode and the crime rate of the matching zip (null when unknown)."""
    t = _t(spark, data_dir)
    return columns.crime_rate(t.address, t.community_environment)


def with_claim_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """house_id and the number of distinct claims filed on the house (0 when none)."""
    t = _t(spark, data_dir)
    return columns.claim_count(t.house_info, t.claim_history)


# Claims ----------------------------------------------------------------------

def claims_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims and distinct houses per calendar month, with empty months filled with 0."""
    return pc.claims_monthly_series(_t(spark, data_dir).claim_history)


def claim_gap_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dated claim with the previous claim on its house and the days between them."""
    return pc.claim_gap_days(_t(spark, data_dir).claim_history)


def claims_within_policy_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (claim, policy) pair on the same house whose term contains the claim date."""
    t = _t(spark, data_dir)
    return pc.claims_within_policy_term(t.claim_history, t.case_portal)


def uncovered_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims that no policy in force on the claim date covers, with the reason."""
    t = _t(spark, data_dir)
    return pc.uncovered_claims(t.claim_history, t.case_portal)


def duplicate_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of claims with the same house, customer and date under different ids."""
    return pc.duplicate_claims(_t(spark, data_dir).claim_history)


def repeat_claim_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Houses with claims in at least ``min_years`` distinct calendar years."""
    return pc.repeat_claim_houses(_t(spark, data_dir).claim_history)


def rolling_claims_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims per zip and month, with the count over that month and the eleven before it."""
    t = _t(spark, data_dir)
    return pc.rolling_claims_by_zip(t.claim_history, t.house_info, t.address)


def claim_frequency_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Houses, claims and claims per house for each zip, next to its crime and flood rates."""
    t = _t(spark, data_dir)
    return pc.claim_frequency_by_zip(t.claim_history, t.house_info, t.address, t.community_environment)


def claims_exceeding_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims whose completed payouts exceed the largest limit in force on the house that day."""
    t = _t(spark, data_dir)
    return pc.claims_exceeding_limit(t.claim_history, t.case_portal, t.payment)


# Payments --------------------------------------------------------------------

def payment_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalized status: stored rows, distinct payment ids, total, zero and negative amounts."""
    return payments.payment_status_summary(_t(spark, data_dir).payment)


def payout_by_coverage_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct payment rows per coverage and claim year, with amounts split by status."""
    t = _t(spark, data_dir)
    return payments.payout_by_coverage_year(t.payment, t.claim_history)


def claim_severity_by_coverage_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed payout per claim by coverage and claim year, to track severity trends."""
    t = _t(spark, data_dir)
    return payments.claim_severity_by_coverage_year(t.payment, t.claim_history)


def payout_quantiles_by_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of distinct payment amounts per coverage."""
    return payments.payout_quantiles_by_coverage(_t(spark, data_dir).payment)


def payout_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from a claim to its report and to its first payout, per claim year."""
    t = _t(spark, data_dir)
    return journal.payout_delay(t.claim_history, t.journal, t.payment)


def claims_reserve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money still to be set aside per claim year; the payout triangle behind it is kept as a table."""
    t = _t(spark, data_dir)
    triangle = f"{work_dir(spark, 'claims_reserve')}/payout_triangle"
    journal.payout_triangle(t.claim_history, t.payment, t.journal).write.parquet(triangle)
    return journal.claims_reserve(spark.read.parquet(triangle))


# Houses ----------------------------------------------------------------------

def house_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per house: valuables, protections, claims, policies and zip hazards."""
    t = _t(spark, data_dir)
    return houses.house_profile(t.house_info, t.internal_possession, t.security_system,
                                t.claim_history, t.case_portal, t.address, t.community_environment)


def house_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Internal risk rating per house: a weighted sum of its factors."""
    t = _t(spark, data_dir)
    return houses.house_risk_score(t.house_info, t.address, t.community_environment,
                                   t.security_system, t.claim_history)


def initial_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initial yearly price per house and whether the crime and claim rules allow a policy."""
    t = _t(spark, data_dir)
    return houses.initial_price(t.house_info, t.internal_possession, t.address,
                                t.community_environment, t.security_system, t.claim_history)


def zip_exposure_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``top`` zips by total replacement cost of their houses, with hazard rates."""
    t = _t(spark, data_dir)
    return houses.zip_exposure_top(t.house_info, t.address, t.community_environment)


def security_system_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims per house among houses with each kind of security system, and among the rest."""
    t = _t(spark, data_dir)
    return houses.security_system_effect(t.security_system, t.house_info, t.claim_history)


def loss_frequency_by_construction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Houses, claims and claims per house by construction type and build decade."""
    t = _t(spark, data_dir)
    return houses.loss_frequency_by_construction(t.house_info, t.claim_history)


# Policies --------------------------------------------------------------------

def active_policies_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coverage: policies in force on ``as_of`` and the total limit they insure."""
    t = _t(spark, data_dir)
    return policies.active_policies_as_of(t.case_portal, t.case_coverage, t.coverage_options)


def policy_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of policies on the same house whose terms share at least one day."""
    return policies.policy_overlap(_t(spark, data_dir).case_portal)


def renewal_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chains of a customer's consecutive policies on one house with continuous cover."""
    return policies.renewal_chains(_t(spark, data_dir).case_portal)


def customer_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: first and last policy dates, policies, houses and days covered."""
    return policies.customer_tenure(_t(spark, data_dir).case_portal)


def high_crime_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policies in force on ``as_of`` on houses in zips at or above the crime limit."""
    t = _t(spark, data_dir)
    return policies.high_crime_policies(t.case_portal, t.house_info, t.address, t.community_environment)


def policy_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per policy and problem found in its fields or references."""
    t = _t(spark, data_dir)
    return policies.policy_anomalies(t.case_portal, t.customer_info, t.house_info)


def case_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per policy with customer, place, coverage names, valuables and claims in term."""
    t = _t(spark, data_dir)
    return policies.case_detail(t.case_portal, t.customer_info, t.house_info, t.address,
                                t.case_coverage, t.coverage_options, t.internal_possession,
                                t.claim_history)


def coverage_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``top`` coverages by distinct policies within each education level of the holders."""
    t = _t(spark, data_dir)
    return policies.coverage_popularity(t.case_coverage, t.case_portal, t.customer_info,
                                        t.coverage_options)


def coverage_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coverage: policies, share of customers holding it, payouts, revenue and margin."""
    t = _t(spark, data_dir)
    return policies.coverage_margin(t.coverage_options, t.case_coverage, t.case_portal,
                                    t.customer_info, t.payment)


def coverage_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverages bought together: policies holding both of a pair, support and lift."""
    return policies.coverage_pairs(_t(spark, data_dir).case_coverage)


def sample_policies_for_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Bernoulli sample of distinct (case, coverage) pairs, stratified by coverage."""
    return policies.sample_policies_for_audit(_t(spark, data_dir).case_coverage)


def policy_prior_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Losses known when each policy began, and the claims that followed within its term."""
    t = _t(spark, data_dir)
    return journal.policy_prior_losses(t.case_portal, t.claim_history, t.journal, t.payment)


def coverage_loss_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earned premium against completed payouts per coverage and year."""
    t = _t(spark, data_dir)
    return coverages.coverage_loss_ratio(t.case_coverage, t.case_portal, t.coverage_price, t.payment,
                                         t.claim_history)


def coverage_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each policy in force, the coverage it lacks that holders of its coverages most often have."""
    t = _t(spark, data_dir)
    return coverages.coverage_offers(t.case_coverage, t.case_portal, t.coverage_options)


def coverage_preference_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which coverages each customer segment prefers, compared with all policyholders."""
    t = _t(spark, data_dir)
    return coverages.coverage_preference_by_segment(t.customer_info, t.address, t.case_portal,
                                                    t.case_coverage, t.coverage_options)


# Customers -------------------------------------------------------------------

def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per customer for underwriting look-ups."""
    t = _t(spark, data_dir)
    return customers.customer_profile(t.customer_info, t.address, t.community_environment,
                                      t.customer_source, t.case_portal, t.claim_history)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, policies and mean deductible and limit per segment value, plus a total."""
    t = _t(spark, data_dir)
    return customers.customer_segments(t.customer_info, t.address, t.case_portal)


def source_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per acquisition channel: customers, converted customers, conversion and spend per conversion."""
    t = _t(spark, data_dir)
    return customers.source_efficiency(t.customer_source, t.customer_info, t.case_portal)


def channel_acquisition_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advertising spend per newly won policyholder, by acquisition channel and year."""
    t = _t(spark, data_dir)
    return customers.channel_acquisition_cost(t.customer_source, t.customer_info, t.case_portal, t.journal)


# Data quality ----------------------------------------------------------------

def duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers entered more than once: same SSN (without surrounding blanks) and birth date."""
    return quality.duplicate_customers(_t(spark, data_dir).customer_info)


def duplicate_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses stored more than once under different ids, compared loosely (state ignored)."""
    return quality.duplicate_addresses(_t(spark, data_dir).address)


# Rules -----------------------------------------------------------------------

def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose required key column is null, per table and key column (zeros included)."""
    return rules.check_not_null(_t(spark, data_dir).as_dict())


def check_max_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct string values over 40 characters (trailing blanks ignored), with their row counts."""
    return rules.check_max_length(_t(spark, data_dir).as_dict())


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values held by more than one row, with row and distinct-row counts."""
    return rules.check_primary_key(_t(spark, data_dir).as_dict())


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per relationship: child rows and distinct keys whose non-null reference has no parent."""
    return rules.check_foreign_key(_t(spark, data_dir).as_dict())


def check_high_crime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses whose zip has a crime rate at or above the limit (64 passes, 65 fails)."""
    t = _t(spark, data_dir)
    return rules.check_high_crime(t.address, t.community_environment)


def check_claim_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policies on houses with more than ``cap`` distinct claims (5 passes, 6 fails)."""
    t = _t(spark, data_dir)
    return rules.check_claim_cap(t.case_portal, t.claim_history)


def check_zero_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments of exactly 0, repeats included; negative, tiny and null amounts pass."""
    return rules.check_zero_payment(_t(spark, data_dir).payment)


def audit_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts per table and rule over stored data, zero counts included."""
    return rules.audit_constraints(_t(spark, data_dir).as_dict())


# Loading, identity, views and rewrites ----------------------------------------

def assign_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """New ids for claims taken in claim-date order (undated first), then claim id."""
    return identity.claim_identity(_t(spark, data_dir).claim_history)


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows returned by ``SELECT *`` from each registered name, queried through SQL."""
    names = views.register_views(spark, _t(spark, data_dir).as_dict())
    return views.view_row_counts(spark, names)


def near_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers entered more than once, up to two typing errors apart, with the record that survives."""
    ensure_checkpoint_dir(spark)
    return matching.near_duplicate_customers(_t(spark, data_dir).customer_info)


def expected_claims_by_house(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each house with its insured years, its claims in them, and the yearly claims to expect from its kind."""
    factors = f"{work_dir(spark, 'expected_claims')}/factors"
    return rates.expected_claims_by_house(_t(spark, data_dir).as_dict(), factors)


def credible_claim_rate_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly claims per house of each zip, drawn towards the overall rate where the zip has few houses."""
    t = _t(spark, data_dir)
    return rates.credible_claim_rate_by_zip(t.claim_history, t.house_info, t.address, t.community_environment)


def customer_retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers still insured after so many days, per acquisition channel."""
    t = _t(spark, data_dir)
    return retention.customer_retention_curve(t.case_portal, t.customer_info)


def coverage_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of two or more coverages that at least one percent of policies hold, with share and lift."""
    return bundles.coverage_bundles(_t(spark, data_dir).case_coverage)


def coverage_price_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin and customer share per coverage and year, and how many coverages beat it on both."""
    t = _t(spark, data_dir)
    return bundles.coverage_price_balance(t.case_coverage, t.case_portal, t.coverage_price, t.payment, t.claim_history)


def sql_lookup_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every policy with what the five SQL look-up functions return for its customer, house and zip code."""
    t = _t(spark, data_dir)
    views.register_views(spark, t.as_dict())
    views.register_lookup_functions(spark, t.email_directory)
    return spark.sql(views.POLICY_LOOKUPS)


def loose_text_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled rows and different values of each text column, compared without regard to case and trailing blanks."""
    views.register_views(spark, _t(spark, data_dir).as_dict())
    return views.text_value_counts(spark)


def load_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every table into ``out_dir/tables/<name>``; quarantine into ``out_dir/quarantine/<name>``."""
    return loader.load_dataset(spark, _t(spark, data_dir).as_dict(), work_dir(spark, "load_dataset"))


def dedupe_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per distinct payment row, with its copy count, and read it back."""
    target = work_dir(spark, "dedupe_payments")
    return files.write_deduplicated_payments(_t(spark, data_dir).payment, target)


def partition_claims_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the claims as a folder partitioned by claim year, replacing ``target`` when complete."""
    target = f"{work_dir(spark, 'partition_claims_by_year')}/claim_history"
    return files.partition_claims_by_year(_t(spark, data_dir).claim_history, target)


def guarded_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the whole payment table into an empty stored payment table."""
    t = _t(spark, data_dir)
    stored = f"{work_dir(spark, 'guarded_insert')}/payment"
    spark.createDataFrame([], TABLES["payment"].schema).write.parquet(stored)
    parents = {"claim_history": t.claim_history, "coverage_options": t.coverage_options}
    return writes.insert_report(spark, "payment", t.payment, stored, parents)


def apply_possession_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valuables table after the feed of changes, written with the refused changes to a work folder."""
    t = _t(spark, data_dir)
    out = work_dir(spark, "apply_possession_changes")
    return changes.apply_possession_changes(t.possession_change, t.internal_possession, t.house_info,
                                            f"{out}/internal_possession", f"{out}/refused")


def merge_customer_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repointed references; the merged tables are written to a work folder."""
    t = _t(spark, data_dir)
    out = work_dir(spark, "merge_customer_duplicates")
    merged = quality.apply_customer_merge(t.customer_info, t.case_portal, t.claim_history)
    for name, df in merged.items():
        df.write.parquet(f"{out}/{name}")
    return quality.merge_customer_duplicates(t.customer_info, t.case_portal, t.claim_history)


# Streams ---------------------------------------------------------------------

def stream_payment_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final status of every distinct payment row seen by the validation stream."""
    t = _t(spark, data_dir)
    out = work_dir(spark, "stream_payment_validation")
    stream_payments.start_payment_validation(
        sinks.stored_table_stream(spark, data_dir, "payment"), t.claim_history, t.coverage_options,
        f"{out}/data", f"{out}/checkpoint").awaitTermination()
    return stream_payments.payment_validation_result(spark, f"{out}/data")


def stream_payment_totals_by_claim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current totals per claim: the latest update of each claim."""
    out = work_dir(spark, "stream_payment_totals_by_claim")
    stream_payments.start_payment_totals(sinks.stored_table_stream(spark, data_dir, "payment"), f"{out}/data",
                                         f"{out}/checkpoint").awaitTermination()
    return stream_payments.payment_totals_result(spark, f"{out}/data")


def stream_guarded_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per micro-batch: its outcome, row count and failing rules with counts."""
    t = _t(spark, data_dir)
    out = work_dir(spark, "stream_guarded_insert")
    stream_payments.start_guarded_payment_insert(
        sinks.stored_table_stream(spark, data_dir, "payment"), t.claim_history, t.coverage_options,
        f"{out}/data", f"{out}/checkpoint").awaitTermination()
    return stream_payments.guarded_insert_report(spark, f"{out}/data")


def stream_claim_cap_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerted houses with their final distinct claim count and the claim that passed the cap."""
    out = work_dir(spark, "stream_claim_cap_alerts")
    stream_claims.start_claim_cap_alerts(sinks.stored_table_stream(spark, data_dir, "claim_history"), f"{out}/data",
                                         f"{out}/checkpoint").awaitTermination()
    return stream_claims.claim_cap_alerts_result(spark, f"{out}/data")


def stream_claims_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims and late claims per month, summed over all batches."""
    out = work_dir(spark, "stream_claims_by_month")
    stream_claims.start_claims_by_month(sinks.stored_table_stream(spark, data_dir, "claim_history"), f"{out}/data",
                                        f"{out}/checkpoint").awaitTermination()
    return stream_claims.claims_by_month_result(spark, f"{out}/data")


def stream_unpaid_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported claims without a completed payment after 60 days, from the journal read as a stream."""
    out = work_dir(spark, "stream_unpaid_claims")
    unpaid.start_unpaid_claim_alerts(sinks.stored_table_stream(spark, data_dir, "journal"), _t(spark, data_dir).payment,
                                     f"{out}/data", f"{out}/checkpoint").awaitTermination()
    return unpaid.unpaid_claims(spark, f"{out}/data")


# Graphs, fits and clusters ---------------------------------------------------

def household_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households: customers linked through a shared address or a shared house."""
    t = _t(spark, data_dir)
    return graph.household_components(t.customer_info, t.case_portal, t.claim_history)


def risk_weight_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the house risk factors to the observed claim counts; one row per weight."""
    t = _t(spark, data_dir)
    feats = houses.house_features(t.house_info, t.address, t.community_environment,
                                  t.security_system, t.claim_history)
    return fit.risk_weight_fit(feats)


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of ``k`` segments; returns (customer_id, cluster)."""
    t = _t(spark, data_dir)
    return cluster.customer_clusters(t.customer_info, t.case_portal, t.case_coverage, t.coverage_options)


def approx_distinct_claimants_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers filing claims per zip (HyperLogLog++, relative error ``rsd``)."""
    t = _t(spark, data_dir)
    return pc.approx_distinct_claimants_by_zip(t.claim_history, t.house_info, t.address)


def premium_exposure_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zip: houses, insured value, total initial yearly price and eligible houses."""
    t = _t(spark, data_dir)
    return houses.premium_exposure_by_zip(t.house_info, t.internal_possession, t.address,
                                          t.community_environment, t.security_system, t.claim_history)


def policy_lapse_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of policies per acquisition channel that were not renewed."""
    t = _t(spark, data_dir)
    return customers.policy_lapse_by_source(t.case_portal, t.customer_info)
