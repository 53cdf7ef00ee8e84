"""Registry of jobs that can be run by name."""

from clipscribe.plans import (
    audio_store,
    audits,
    change_feed,
    completion,
    consolidation,
    cycle,
    database,
    extraction,
    failures,
    forecast,
    history,
    imports,
    lineage,
    long_running,
    manifests,
    predictions,
    progress,
    queue,
    recognition,
    recognizer_load,
    reconciliation,
    resumption,
    retries,
    transcripts,
)
from clipscribe.streaming import change_feed as live_change_feed
from clipscribe.streaming import (
    cycles,
    deferred,
    error_bursts,
    readiness,
    recognizer_log,
)

JOBS = {
    job.__name__: job
    for job in (
        cycle.cycle_summary,
        cycle.transcription_cycle,
        cycle.transcribe_all_siblings,
        cycle.claim_jobs,
        cycle.transcribe_jobs,
        cycle.record_outcomes,
        database.run_database_cycle,
        extraction.extract_open_work,
        reconciliation.reconcile_concurrent_edits,
        resumption.resume_recognition,
        retries.retry_after_cycle,
        retries.drain_queue,
        retries.retranscribe_stale_jobs,
        completion.complete_segments,
        completion.complete_sections,
        completion.complete_assignees,
        completion.completion_cascade,
        failures.fail_jobs,
        failures.fail_rejected_jobs,
        failures.release_stale_claims,
        queue.pending_jobs,
        queue.rejected_jobs,
        queue.next_job_pages,
        queue.queue_blockers,
        queue.pending_audio_volume,
        queue.plan_cycle_batches,
        recognition.fetch_clip_audio,
        recognition.recognize_clips,
        recognition.failure_causes,
        recognition.failing_audio_files,
        recognition.recognize_distinct_audio,
        recognition.recognize_long_running,
        recognition.save_pending_audio,
        recognition.transcribe_folder,
        long_running.operation_results,
        long_running.finish_long_running_jobs,
        long_running.low_confidence_passages,
        long_running.recognizer_agreement,
        recognizer_load.recognizer_concurrency,
        recognizer_load.approx_latency_quantiles,
        recognizer_load.fit_recognition_latency,
        manifests.parse_manifests,
        manifests.manifest_clips,
        manifests.unsafe_clip_entries,
        manifests.approx_frequent_clips,
        manifests.shared_audio_groups,
        audio_store.audio_format_check,
        audio_store.unreferenced_audio,
        transcripts.transcript_entries,
        transcripts.transcript_coverage,
        transcripts.transcript_timings,
        transcripts.export_document_transcripts,
        transcripts.review_sample,
        imports.load_export,
        consolidation.consolidate_tables,
        change_feed.merge_job_changes,
        change_feed.job_state_intervals,
        change_feed.approx_active_users,
        history.renumber_history,
        history.user_attempts,
        history.state_transitions,
        history.repeat_failures,
        history.retry_success_curve,
        audits.orphan_rows,
        audits.section_count_audit,
        audits.premature_completions,
        audits.job_state_drift,
        audits.master_state_audit,
        progress.project_progress,
        progress.backlog_aging,
        progress.daily_backlog,
        progress.turnaround_percentiles,
        lineage.job_lineage,
        lineage.blocked_downstream,
        predictions.predict_first_attempt_failure,
        predictions.predict_transcript_rejection,
        forecast.forecast_job_arrivals,
        cycles.transcribe_arriving_jobs,
        deferred.transcribe_when_ready,
        readiness.stream_late_manifests,
        readiness.stream_audio_readiness,
        readiness.stream_section_progress,
        live_change_feed.stream_job_states,
        live_change_feed.stream_assignee_progress,
        live_change_feed.stream_job_throughput,
        recognizer_log.stream_transcript_assembly,
        recognizer_log.stream_operation_deadlines,
        error_bursts.stream_error_bursts,
    )
}
