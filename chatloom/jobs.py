"""Job registry. Each job takes a SparkSession and an input directory and returns a DataFrame."""

from chatloom.accounts import logins, lookalikes, signups
from chatloom.analytics import (
    abuse,
    activity,
    conversations,
    funnel,
    network,
    sketches,
    vocabulary,
)
from chatloom.messaging import audits, connections, delivery, frames, ingest, presence
from chatloom.models import (
    authorship,
    churn,
    forecast,
    recommendations,
    segments,
    spam,
    topics,
)
from chatloom.plans import (
    batch_run,
    deletion,
    erasure,
    event_replay,
    exports,
    frame_retry,
    history_refresh,
    integrity,
    load,
)
from chatloom.rooms import changes, directory, history, pages, replay
from chatloom.streaming import browsing, membership, messages, registration, traffic

JOBS = {
    job.__name__: job
    for job in (
        audits.misrouted_frames,
        audits.markup_exposure,
        audits.impersonation_audit,
        audits.unauthenticated_listeners,
        connections.membership_intervals,
        connections.room_members_at,
        connections.room_peak_concurrency,
        delivery.message_fanout,
        delivery.visible_deliveries,
        delivery.connection_delivery_totals,
        delivery.room_feed,
        delivery.history_gap,
        frames.frame_decode,
        frames.frame_resolve,
        frames.user_lookup,
        frames.ingest_health_daily,
        ingest.message_ingest,
        ingest.message_append,
        presence.reconnect_losses,
        presence.user_online_time,
        presence.unread_counts,
        changes.room_change_validate,
        changes.room_upsert,
        directory.room_directory,
        directory.room_lookup,
        directory.room_page,
        directory.room_summary,
        history.room_history,
        history.room_history_all,
        history.room_messages,
        history.user_messages,
        history.message_authors,
        history.room_scrollback,
        pages.room_page_serve,
        replay.room_changes_replay,
        logins.request_gate,
        logins.last_login_merge,
        lookalikes.lookalike_usernames,
        signups.signup_validate,
        signups.user_register,
        batch_run.chat_batch_run,
        deletion.room_delete_cascade,
        deletion.user_delete_cascade,
        deletion.delete_impact,
        erasure.user_log_erasure,
        event_replay.chat_event_replay,
        exports.frame_encode,
        exports.transcript_export,
        exports.user_data_export,
        exports.message_archive,
        frame_retry.rejected_frame_retry,
        history_refresh.history_refresh,
        integrity.duplicate_keys,
        integrity.orphan_messages,
        load.chat_store_load,
        abuse.copy_paste_rings,
        abuse.approx_spam_variants,
        activity.activity_rollup,
        activity.active_users_rolling,
        activity.retention_cohorts,
        activity.user_summary,
        activity.top_posters,
        activity.room_traffic_spikes,
        conversations.conversation_bursts,
        conversations.reply_latency,
        conversations.double_sends,
        conversations.reply_threads,
        conversations.mention_inbox,
        funnel.visit_funnel,
        network.mention_influence,
        network.user_communities,
        network.related_rooms,
        sketches.approx_room_authors,
        sketches.approx_connection_durations,
        vocabulary.message_search,
        vocabulary.trending_terms,
        vocabulary.approx_frequent_terms,
        authorship.authorship_check,
        churn.churn_prediction,
        forecast.room_traffic_forecast,
        recommendations.room_recommendations,
        segments.user_segments,
        spam.spam_classifier,
        topics.room_topics,
        browsing.stream_site_visits,
        browsing.stream_page_to_socket,
        membership.stream_membership,
        membership.stream_fanout,
        messages.stream_ingest,
        messages.stream_history_view,
        messages.stream_delete_cascade,
        registration.stream_user_register,
        traffic.stream_room_rates,
        traffic.stream_flood_alerts,
    )
}
