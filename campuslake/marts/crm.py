"""The ``crm_opportunity`` and ``crm_lead`` marts.

CRM shares no reliable join key with the other domains, so it is modelled separately.
"""

from pyspark.sql import DataFrame

from campuslake.functions.logic import is_one_of
from campuslake.functions.text import full_name
from campuslake.marts.dimensions import with_account
from campuslake.model import ACTIVITY_TYPES, LEAD_STATUSES
from campuslake.operators.frames import derive, project, summarise
from campuslake.operators.joins import attach_summary
from campuslake.sources.tables import Tables

# The mart's published columns, in order.
OPPORTUNITY_COLUMNS = """
    opportunity_id opportunity_name
    account_id account_name industry account_country account_annual_revenue account_employees
    stage amount created_at close_date
    activity_count call_activity_count demo_activity_count email_activity_count meeting_activity_count
    note_activity_count first_activity_at last_activity_at has_activities contact_count has_contacts
    is_open is_closed is_won is_lost invalid_close_date_flag
""".split()


def summarise_activities(activities: DataFrame) -> DataFrame:
    """Count activities per opportunity, in total and by type. Unknown types count only towards the total."""
    counts_by_type = {
        f"{activity_type}_activity_count": f"count_if(type = '{activity_type}')"
        for activity_type in ACTIVITY_TYPES
    }
    return summarise(
        activities.filter("opportunity_id IS NOT NULL"),
        "opportunity_id",
        activity_count="count(*)",
        **counts_by_type,
        first_activity_at="min(occurred_at)",
        last_activity_at="max(occurred_at)",
    )


def summarise_contacts(opportunity_contacts: DataFrame) -> DataFrame:
    """Count distinct contacts for each opportunity that has a contact row."""
    linked_contacts = opportunity_contacts.filter("opportunity_id IS NOT NULL")
    return summarise(
        linked_contacts, "opportunity_id", contact_count="count(DISTINCT contact_id)"
    )


def build_opportunity_facts(silver: Tables) -> DataFrame:
    """Return opportunities with their activity and contact metrics, without the account lookup."""
    return _with_engagement_metrics(_select_opportunities(silver), silver)


def crm_opportunity(silver: Tables) -> DataFrame:
    """Build the opportunity mart, with one row per opportunity.

    ``amount`` has no currency and is never combined with billing amounts.
    """
    return _with_engagement_metrics(
        with_account(_select_opportunities(silver), silver), silver
    ).selectExpr(*OPPORTUNITY_COLUMNS)


def _select_opportunities(silver: Tables) -> DataFrame:
    """Select opportunities and derive their stage flags. A null or unknown stage is treated as open."""
    is_closed = is_one_of("stage", "won", "lost")
    return project(
        silver["opportunities"],
        "opportunity_id",
        "account_id",
        "stage",
        "amount",
        "created_at",
        "close_date",
        opportunity_name="name",
        is_open=f"NOT {is_closed}",
        is_closed=is_closed,
        is_won=is_one_of("stage", "won"),
        is_lost=is_one_of("stage", "lost"),
        invalid_close_date_flag="NOT close_date_quality_valid",
    )


def _with_engagement_metrics(opportunities: DataFrame, silver: Tables) -> DataFrame:
    with_activities = attach_summary(
        opportunities,
        summarise_activities(silver["activities"]),
        "opportunity_id",
        nullable=("first_activity_at", "last_activity_at"),
    )
    return derive(
        attach_summary(
            with_activities,
            summarise_contacts(silver["opportunity_contacts"]),
            "opportunity_id",
        ),
        has_activities="activity_count > 0",
        has_contacts="contact_count > 0",
    )


def crm_lead(silver: Tables) -> DataFrame:
    """Build the lead mart: one row per lead, with funnel flags. An unknown status is neither open nor closed."""
    return project(
        silver["leads"],
        "lead_id",
        "first_name",
        "last_name",
        lead_name=full_name("first_name", "last_name"),
        email="email",
        lead_source="source",
        lead_status="status",
        lead_score="score",
        created_at="created_at",
        **{f"is_{status}": is_one_of("status", status) for status in LEAD_STATUSES},
        is_open=is_one_of("status", "new", "contacted", "qualified"),
        is_closed=is_one_of("status", "converted", "lost"),
    )
