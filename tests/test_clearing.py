"""Test that clearing by id, the stage that processes every record, needs only one shuffle."""

from tests.support import to_multiset, feeds, payment, posting, recorded_plans
from tieout import Tolerance
from tieout.operators.clearing import clear_in_stages
from tieout.operators.id_match import union_records


def test_clearing_by_id_uses_single_shuffle(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    payments = [payment("T1"), payment("T2", 7.0), payment(None, 9.0, user_id="U2")]
    postings = [
        posting("T1", 60.0),
        posting("T1", 40.0),
        posting("EXT2", 7.0),
        posting(None, 9.0),
    ]
    with recorded_plans(session) as plans:
        records_df = clear_in_stages(
            union_records(*feeds(session, payments, postings), "merchant"), Tolerance()
        )
    assert to_multiset(records_df.select("stage", "match_id")) == {
        ("id", "T1"): 3,
        ("id_number", "T2"): 2,
        ("open", None): 2,
    }
    id_stage_plan = next(plan for plan in plans if "match_id" in plan)
    assert id_stage_plan.count("Exchange") == 1
