"""Runnable jobs: one function per report, taking a session and the folder of extracts.

Each job reads the extracts it needs from ``root`` (``<root>/<table>.parquet``
by default), runs the report and returns its DataFrame. Jobs whose output
feeds other teams (review flags, cleaned bookings, dashboards, customer
profiles and segments, the current-status table) also publish it as a new
snapshot under the session's output folder and return the published rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import anomalies as an
from staylens.operators import balances as ba
from staylens.operators import cancellations as ca
from staylens.operators import clusters as cl
from staylens.operators import customers as cu
from staylens.operators import dashboards as da
from staylens.operators import follow_up as fo
from staylens.operators import integrity as ig
from staylens.operators import matching as ma
from staylens.operators import occupancy as oc
from staylens.operators import offers as of
from staylens.operators import pricing as pr
from staylens.operators import rates as ra
from staylens.operators import refunds as rf
from staylens.operators import revenue as rv
from staylens.operators import rfm
from staylens.operators import status as st
from staylens.operators import timing as ti
from staylens.plans.sinks import publish
from staylens.sources import HotelTables
from staylens.sources import landing
from staylens.sources.tables import scan_bookings as _scan_bookings
from staylens.sources.tables import scan_rooms as _scan_rooms

AS_OF = dt.date(2025, 2, 11)


def _t(spark: SparkSession, root: str) -> HotelTables:
    return HotelTables(spark, root)


# Sources and audits


def land_hotel_tables(spark: SparkSession, root: str) -> DataFrame:
    return landing.land_hotel_tables(spark, root)


def scan_rooms(spark: SparkSession, root: str) -> DataFrame:
    return _scan_rooms(_t(spark, root).rooms)


def scan_bookings(spark: SparkSession, root: str) -> DataFrame:
    return _scan_bookings(_t(spark, root).bookings)


def primary_key_audit(spark: SparkSession, root: str) -> DataFrame:
    return ig.primary_key_audit(_t(spark, root).all())


def foreign_key_audit(spark: SparkSession, root: str) -> DataFrame:
    return ig.foreign_key_audit(_t(spark, root).all())


# Occupancy and booking share


def lowest_share_room_type(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return oc.lowest_share_room_type(t.bookings, t.rooms)


def room_type_share_price(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return oc.room_type_share_price(t.bookings, t.rooms)


def bookings_by_season(spark: SparkSession, root: str) -> DataFrame:
    return oc.bookings_by_season(_t(spark, root).bookings)


def monthly_booking_share(spark: SparkSession, root: str) -> DataFrame:
    return oc.monthly_booking_share(_t(spark, root).bookings)


def monthly_booking_share_fixed(spark: SparkSession, root: str) -> DataFrame:
    return oc.monthly_booking_share_fixed(_t(spark, root).bookings)


def seasonal_booking_share(spark: SparkSession, root: str) -> DataFrame:
    return oc.seasonal_booking_share(_t(spark, root).bookings)


def room_nights(spark: SparkSession, root: str) -> DataFrame:
    return oc.room_nights(_t(spark, root).bookings)


def daily_occupancy(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return publish(oc.daily_occupancy(t.bookings, t.rooms), "daily_occupancy")


def monthly_occupancy(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return oc.monthly_occupancy(t.bookings, t.rooms)


def seasonal_occupancy(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return oc.seasonal_occupancy(t.bookings, t.rooms)


def booking_pace(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ti.booking_pace(t.bookings, t.rooms, AS_OF)


# Review rules


def unusual_days(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return publish(ti.unusual_days(t.bookings, t.payments), "unusual_days")


def anomaly_flags(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return publish(an.anomaly_flags(t.bookings, t.payments, AS_OF), "anomaly_flags")


def clean_bookings(spark: SparkSession, root: str) -> DataFrame:
    return publish(an.clean_bookings(_t(spark, root).bookings, AS_OF), "clean_bookings")


def late_unconfirmed_payments(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return an.late_unconfirmed_payments(t.payments, t.bookings)


def payments_after_cancellation(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return an.payments_after_cancellation(t.payments, t.bookings)


def duplicate_guest_bookings(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return an.duplicate_guest_bookings(t.bookings, t.customers)


def repeated_card_payments(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return an.repeated_card_payments(t.payments, t.bookings)


def no_show_customers(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return an.no_show_customers(t.bookings, t.customers, t.payments)


def no_show_customers_fixed(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return an.no_show_customers_fixed(t.bookings, t.customers, t.payments)


def cancelled_service_usage(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return an.cancelled_service_usage(t.bookings, t.service_usage)


def payments_before_booking(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return an.payments_before_booking(t.payments, t.bookings)


def payments_before_booking_rows(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return an.payments_before_booking_rows(t.payments, t.bookings)


def cancelled_check_ins(spark: SparkSession, root: str) -> DataFrame:
    return an.cancelled_check_ins(_t(spark, root).bookings, AS_OF)


def double_bookings(spark: SparkSession, root: str) -> DataFrame:
    return an.double_bookings(_t(spark, root).bookings)


def overlapping_stays(spark: SparkSession, root: str) -> DataFrame:
    return an.overlapping_stays(_t(spark, root).bookings)


def conflict_groups(spark: SparkSession, root: str) -> DataFrame:
    return an.conflict_groups(_t(spark, root).bookings)


# Revenue and services


def top_service_by_quantity(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return rv.top_service_by_quantity(t.service_usage, t.services)


def top_service_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return rv.top_service_by_revenue(t.service_usage, t.services)


def top_room_type_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return rv.top_room_type_by_revenue(t.bookings, t.rooms, t.payments)


def booking_concentration(spark: SparkSession, root: str) -> DataFrame:
    return rv.booking_concentration(_t(spark, root).bookings)


def revenue_concentration(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return rv.revenue_concentration(t.bookings, t.customers, t.payments)


def revenue_concentration_approx(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return rv.revenue_concentration_approx(t.bookings, t.customers, t.payments)


# Pricing and seasonality


def room_type_price_demand(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return pr.room_type_price_demand(t.bookings, t.rooms)


def season_room_type_share(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return pr.season_room_type_share(t.bookings, t.rooms)


def season_room_type_share_fixed(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return pr.season_room_type_share_fixed(t.bookings, t.rooms)


def season_price_listing(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return pr.season_price_listing(t.bookings, t.rooms)


def season_room_type_bookings(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return pr.season_room_type_bookings(t.bookings, t.rooms)


def status_by_year_season(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return pr.status_by_year_season(t.bookings, t.rooms)


def monthly_booking_trend(spark: SparkSession, root: str) -> DataFrame:
    return pr.monthly_booking_trend(_t(spark, root).bookings)


def month_demand_tiers(spark: SparkSession, root: str) -> DataFrame:
    return pr.month_demand_tiers(_t(spark, root).bookings)


def nightly_rates(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return publish(ra.nightly_rates(t.bookings, t.room_rates), "nightly_rates")


def optimal_price_model(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ra.optimal_price_model(t.rooms, t.bookings, t.room_rates)


# Cancellations


def cancellation_rate(spark: SparkSession, root: str) -> DataFrame:
    return ca.cancellation_rate(_t(spark, root).bookings)


def cancellation_rate_by_room_type(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ca.cancellation_rate_by_room_type(t.bookings, t.rooms)


def cancellation_reasons(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ca.cancellation_reasons(t.bookings, t.rooms, t.booking_changes, t.cancellation_notes)


def noted_cancellation_reasons(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ca.noted_cancellation_reasons(t.bookings, t.rooms, t.booking_changes, t.cancellation_notes)


# Customers


def vip_customers(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return cu.vip_customers(t.bookings, t.customers, t.payments, t.service_usage)


def vip_customers_fixed(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return cu.vip_customers_fixed(t.bookings, t.customers, t.payments, t.service_usage)


def bookings_per_customer(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return cu.bookings_per_customer(t.bookings, t.customers)


def churn_risk_count(spark: SparkSession, root: str) -> DataFrame:
    return cu.churn_risk_count(_t(spark, root).bookings)


def service_spend_by_room_type(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return cu.service_spend_by_room_type(t.bookings, t.service_usage, t.rooms)


def repeat_customer_rate(spark: SparkSession, root: str) -> DataFrame:
    return cu.repeat_customer_rate(_t(spark, root).bookings)


def customer_summary(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return publish(cu.customer_summary(t.customers, t.bookings, t.payments, t.service_usage), "customer_summary")


def hotel_kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return publish(cu.hotel_kpi_summary(t.bookings, t.payments, t.service_usage), "hotel_kpi_summary")


def distinct_guests_by_month_approx(spark: SparkSession, root: str) -> DataFrame:
    return cu.distinct_guests_by_month_approx(_t(spark, root).bookings)


def time_to_next_booking(spark: SparkSession, root: str) -> DataFrame:
    return ti.time_to_next_booking(_t(spark, root).bookings, AS_OF)


def guest_clusters(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return cl.guest_clusters(cl.guest_measures(t.customers, t.bookings, t.payments, t.service_usage))


def likely_same_guest(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return publish(ma.likely_same_guest(t.customers, t.loyalty_signups), "likely_same_guest")


# RFM


def _metrics(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return rfm.rfm_metrics(t.bookings, t.payments, AS_OF)


def rfm_metrics(spark: SparkSession, root: str) -> DataFrame:
    return _metrics(spark, root)


def rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    return rfm.rfm_scores(_metrics(spark, root))


def rfm_scores_fixed(spark: SparkSession, root: str) -> DataFrame:
    return rfm.rfm_scores_fixed(_metrics(spark, root))


def rfm_scores_approx(spark: SparkSession, root: str) -> DataFrame:
    return rfm.rfm_scores_approx(_metrics(spark, root))


def rfm_cells(spark: SparkSession, root: str) -> DataFrame:
    return rfm.rfm_cells(rfm_scores(spark, root))


def rfm_segments(spark: SparkSession, root: str) -> DataFrame:
    return publish(rfm.rfm_segments(rfm_scores(spark, root)), "rfm_segments")


def rfm_segments_fixed(spark: SparkSession, root: str) -> DataFrame:
    return publish(rfm.rfm_segments(rfm_scores_fixed(spark, root)), "rfm_segments_fixed")


def rfm_distribution(spark: SparkSession, root: str) -> DataFrame:
    return rfm.rfm_distribution(rfm_cells(spark, root))


def rfm_distribution_fixed(spark: SparkSession, root: str) -> DataFrame:
    return rfm.rfm_distribution_fixed(rfm.rfm_segments(rfm_scores_fixed(spark, root)))


# Booking status from the change feed


def booking_status_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge the extract's change feed into its bookings and publish the current-status table.

    The table depends on the extract alone, so a rerun replaces it by an
    equal one. Changes of unknown bookings are published for review as
    ``booking_changes_set_aside``.
    """
    t = _t(spark, root)
    unknown = st.split_known(st.valid_changes(t.booking_changes).dropDuplicates(["change_id"]), t.bookings)[1]
    publish(unknown, "booking_changes_set_aside")
    return publish(st.booking_status_merge(t.bookings, t.booking_changes), "booking_status")


def payments_after_cancellation_dated(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return st.payments_after_cancellation_dated(t.bookings, t.booking_changes, t.payments)


# Predictive reports


def churn_model(spark: SparkSession, root: str) -> DataFrame:
    from staylens.operators import models

    t = _t(spark, root)
    return models.churn_model(t.customers, t.bookings, t.payments, AS_OF)


def cancellation_forecast(spark: SparkSession, root: str) -> DataFrame:
    from staylens.operators import cancellation_forecast as cf

    t = _t(spark, root)
    return cf.cancellation_forecast(t.bookings, t.booking_changes, t.payments)


# Tables for BI tools and offers


def booking_facts(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    facts = da.booking_facts(
        t.customers, t.rooms, t.bookings, t.payments, t.service_usage, t.booking_changes, AS_OF
    )
    return publish(facts, "booking_facts")


def revenue_dashboard(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return publish(da.revenue_dashboard(t.rooms, t.bookings, t.payments, t.service_usage), "revenue_dashboard")


def segment_profile(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    profile = of.segment_profile(
        rfm_segments_fixed(spark, root), t.bookings, t.payments, t.rooms, t.services, t.service_usage
    )
    return publish(profile, "segment_profile")


def personal_offers(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    offers = of.personal_offers(rfm_segments_fixed(spark, root), t.bookings, t.services, t.service_usage)
    return publish(offers, "personal_offers")


# Work lists


def cancelled_payment_purpose(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return publish(fo.cancelled_payment_purpose(t.bookings, t.payments, t.service_usage), "cancelled_payment_purpose")


def early_payment_causes(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return publish(fo.early_payment_causes(t.bookings, t.payments), "early_payment_causes")


def unsettled_stays(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    stays = fo.unsettled_stays(t.bookings, t.booking_changes, t.payments, t.service_usage, AS_OF)
    return publish(stays, "unsettled_stays")


def shared_cards(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return publish(fo.shared_cards(t.bookings, t.payments), "shared_cards")


def guest_accounts(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return publish(fo.guest_accounts(t.customers, t.bookings), "guest_accounts")


def settled_balances(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ba.settled_balances(t.bookings, t.rooms, t.payments, t.room_rates)


def refund_audit(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return publish(rf.refund_audit(t.payments, t.refunds), "refund_audit")


def revenue_by_payment_month(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return rf.revenue_by_payment_month(t.payments, t.refunds)
