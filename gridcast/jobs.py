"""Every job of the library by name, each a function of (spark, tables folder)."""

from __future__ import annotations

from gridcast.models import backtest, intervals, season, training
from gridcast.plans import (
    calendar,
    drivers,
    evaluation,
    form,
    history,
    incremental,
    laps,
    qualifying,
    race_table,
    results,
    scenarios,
    sprint_table,
    standings,
    teams,
    testing,
    venues,
)
from gridcast.streaming import live

JOBS = {
    # stored results
    "results_latest_fetch": results.results_latest_fetch,
    "race_valid_finishes": results.race_valid_finishes,
    "points_fallback": results.points_fallback,
    "sprint_flag_counts": results.sprint_flag_counts,
    "dataset_profile": results.dataset_profile,
    "code_name_fanout": results.code_name_fanout,
    "race_winners": results.race_winners,
    "results_with_feed": results.results_with_feed,
    "season_standings": standings.season_standings,
    "team_season_standings": standings.team_season_standings,
    # qualifying and laps
    "race_quali_join": qualifying.race_quali_join,
    "race_quali_join_by_name": qualifying.race_quali_join_by_name,
    "quali_times_seconds": qualifying.quali_times_seconds,
    "quali_from_laps": qualifying.quali_from_laps,
    "quali_with_fallback": qualifying.quali_with_fallback,
    "lap_race_results": laps.lap_race_results,
    "sprint_replace": laps.sprint_replace,
    "sprint_append": laps.sprint_append,
    # drivers, teams, venues
    "driver_career_stats": drivers.driver_career_stats,
    "driver_stats_join": drivers.driver_stats_join,
    "driver_reference": drivers.driver_reference,
    "drivers_by_team": drivers.drivers_by_team,
    "driver_rolling": drivers.driver_rolling,
    "team_reference": teams.team_reference,
    "team_year": teams.team_year,
    "team_race_avg": teams.team_race_avg,
    "team_dim_fill": teams.team_dim_fill,
    "team_track_past": teams.team_track_past,
    "circuit_driver": venues.circuit_driver,
    "driver_track_past": venues.driver_track_past,
    "track_profile_ladder": venues.track_profile_ladder,
    # training tables
    "recency_weight": race_table.recency_weight,
    "median_fill": race_table.median_fill,
    "median_fill_approx": race_table.median_fill_approx,
    "standardise": race_table.standardise,
    "race_feature_table": race_table.race_feature_table,
    "sprint_driver_windows": sprint_table.sprint_driver_windows,
    "sprint_team_circuit": sprint_table.sprint_team_circuit,
    "sprint_feature_table": sprint_table.sprint_feature_table,
    "testing_features": testing.testing_features,
    "testing_placeholder": testing.testing_placeholder,
    # calendar and store updates
    "calendar_status": calendar.calendar_status,
    "availability_estimate": calendar.availability_estimate,
    "recently_finished": calendar.recently_finished,
    "last_completed_round": calendar.last_completed_round,
    "new_rounds": calendar.new_rounds,
    "round_ingest": incremental.round_ingest,
    "idempotent_append": incremental.idempotent_append,
    "round_replace": incremental.round_replace,
    # what-if scenarios
    "scenario_from_json": scenarios.scenario_from_json,
    "scenario_validation": scenarios.scenario_validation,
    "default_grid": scenarios.default_grid,
    "scenario_features_history": scenarios.scenario_features_history,
    "scenario_features_stats": scenarios.scenario_features_stats,
    "rank_predictions": scenarios.rank_predictions,
    "scenario_response_json": scenarios.scenario_response_json,
    # live feed
    "live_recording": live.live_recording,
    "live_message_parse": live.live_message_parse,
    "live_leaderboard": live.live_leaderboard,
    "live_message_count": live.live_message_count,
    "session_top10": live.session_top10,
    # form and history
    "driver_career_by_code": form.driver_career_by_code,
    "race_pace": form.race_pace,
    "wet_race_form": form.wet_race_form,
    "round_audit": form.round_audit,
    "history_backfill": history.history_backfill,
    "results_corrections": history.results_corrections,
    "live_provisional_results": live.live_provisional_results,
    # forecasts
    "walk_forward_backtest": backtest.walk_forward_backtest,
    "training_options_test": backtest.training_options_test,
    "bootstrap_intervals": intervals.bootstrap_intervals,
    "stats_model_scoring": training.stats_model_scoring,
    "season_update": season.season_update,
    "championship_forecast": season.championship_forecast,
    "title_odds": season.title_odds,
    "race_weekend_forecast": season.race_weekend_forecast,
    # models
    "error_metrics": evaluation.error_metrics,
    "stratified_split": training.stratified_split_job,
    "ridge_fit": training.ridge_fit,
    "lasso_fit": training.lasso_fit,
    "boosted_trees_fit": training.boosted_trees_fit,
    "random_forest_fit": training.random_forest_fit,
    "stacked_predictions": training.stacked_predictions,
    "train_race_model": training.train_race_model,
    "train_sprint_model": training.train_sprint_model,
    "feature_importance_top15": training.feature_importance_top15,
    "model_comparison": training.model_comparison,
    "score_scenarios": training.score_scenarios,
    "predicted_podium": training.predicted_podium,
    "retrain_after_ingest": training.retrain_after_ingest,
}
