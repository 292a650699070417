"""Job registry, keyed by name. Each job takes a SparkSession first and returns a DataFrame."""

from peerlake.maintenance import clearing
from peerlake.maintenance import jobs as maintenance
from peerlake.models import dropout, forecast, habits, review_success
from peerlake.plans import (
    exporting,
    importing,
    ingesting,
    loading,
    publishing,
    rebuilding,
    upkeep,
)
from peerlake.reports import (
    attendance,
    checks,
    curriculum,
    estimates,
    points,
    profiles,
    progress,
    reviews,
    rings,
    social,
)
from peerlake.streaming import awards as award_streams
from peerlake.streaming import doors as door_streams
from peerlake.streaming import reviews as review_streams
from peerlake.streaming import rosters as roster_streams
from peerlake.validation import conduct, structure, summary

JOBS = {
    job.__name__: job
    for job in (
        importing.import_csv,
        importing.import_file,
        importing.import_door_files,
        exporting.export_csv,
        exporting.export_dataset,
        loading.load_dataset,
        ingesting.bootstrap_from_files,
        ingesting.merge_imports,
        ingesting.merge_followup_files,
        ingesting.merge_file,
        publishing.publish_reports,
        rebuilding.rebuild_and_publish,
        upkeep.stored_table,
        upkeep.store_contents,
        structure.duplicate_keys,
        structure.duplicate_rows,
        structure.missing_values,
        structure.orphan_rows,
        structure.invalid_task_names,
        structure.invalid_states,
        conduct.ineligible_auto_tests,
        conduct.ineligible_awards,
        conduct.excessive_awards,
        conduct.invalid_door_events,
        summary.integrity_summary,
        maintenance.record_reviews,
        maintenance.record_auto_tests,
        maintenance.award_xp,
        maintenance.record_check_lifecycle,
        maintenance.record_door_events,
        maintenance.append_social_edges,
        maintenance.register_peers,
        maintenance.delete_cascade,
        clearing.delete_where,
        clearing.delete_matching,
        maintenance.replay_request_log,
        maintenance.accrue_points,
        points.pairwise_net_points,
        points.points_change,
        points.points_change_from_pairs,
        points.pair_balances,
        points.points_balance,
        points.ledger_reconciliation,
        checks.check_success_rate,
        checks.top_task_per_day,
        checks.check_outcomes,
        checks.task_funnel,
        checks.birthday_checks,
        checks.birthday_peer_outcomes,
        checks.lucky_days,
        checks.success_streaks,
        reviews.latest_review_start,
        reviews.latest_auto_test_start,
        reviews.last_review_duration,
        reviews.reviewer_scorecard,
        reviews.friend_review_bias,
        reviews.double_booked_reviewers,
        reviews.reviews_off_campus,
        rings.review_rings,
        progress.task_completion_times,
        progress.xp_by_task,
        progress.total_xp,
        progress.most_tasks_completed,
        progress.most_xp,
        progress.xp_leaderboard,
        progress.completed_block,
        progress.block_graduates,
        progress.block_participation,
        progress.passed_two_not_third,
        progress.stalled_before_third_task,
        curriculum.prerequisite_depth,
        curriculum.curriculum_defects,
        curriculum.next_available_tasks,
        curriculum.skipped_prerequisites,
        social.most_friends,
        social.most_distinct_friends,
        social.recommended_reviewer,
        social.recommended_reviewer_mutual,
        social.friend_circles,
        social.reviewer_reputation,
        attendance.stayed_all_day,
        attendance.longest_on_campus,
        attendance.early_arrivals,
        attendance.frequent_leavers,
        attendance.last_arrival,
        attendance.latest_comers,
        attendance.long_absences,
        attendance.campus_visits,
        attendance.peak_occupancy,
        profiles.peer_profile,
        profiles.cohort_retention,
        estimates.approx_campus_visitors,
        estimates.approx_review_duration_quantiles,
        estimates.approx_block_overlap,
        estimates.approx_overused_badges,
        review_success.predict_review_success,
        dropout.predict_dropout,
        habits.attendance_habit_clusters,
        forecast.forecast_campus_visitors,
        review_streams.stream_record_reviews,
        review_streams.stream_points_ledger,
        review_streams.stream_review_durations,
        door_streams.stream_door_traffic,
        door_streams.stream_door_gate,
        award_streams.stream_xp_totals,
        roster_streams.stream_import_peers,
    )
}

# ORDER BY clauses that the CLI applies when printing these reports. Jobs never sort their output.
REPORT_SORT_ORDER = {
    "pairwise_net_points": "1, 2",
    "xp_by_task": "peer, task",
    "points_change": "2 DESC, 1",
    "points_change_from_pairs": "2 DESC, 1",
    "top_task_per_day": "1 DESC, 2",
    "total_xp": "xp, peer",
    "most_friends": "place",
    "early_arrivals": "peer",
    "frequent_leavers": "peer",
}
