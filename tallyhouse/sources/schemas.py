"""Declared schemas of the raw tables. All columns are nullable and keys may have duplicates."""

# Set by the loader on every landing table: ingestion time and feed sequence number (higher is later).
_LOADER_COLUMNS = "_ingested_at timestamp_ntz, _seq bigint"

TRADE_FIELDS = """
    trade_id bigint, account_id bigint, ticker string, trade_date date, side string, quantity bigint,
    price decimal(18,4), notional decimal(18,2), commission decimal(18,2)"""

SCHEMAS = {
    "raw_trades": f"{TRADE_FIELDS}, {_LOADER_COLUMNS}",
    "raw_prices": f"""
        ticker string, price_date date, open_price double, high_price double, low_price double,
        close_price double, volume decimal(38,0), _source string, {_LOADER_COLUMNS}""",
    "raw_users": f"""
        user_id bigint, user_name string, email string, country string, sales_region string, segment string,
        signup_date date, {_LOADER_COLUMNS}""",
    "raw_accounts": f"""
        account_id bigint, user_id bigint, account_type string, opening_balance decimal(18,2),
        {_LOADER_COLUMNS}""",
    "raw_orders": f"""
        order_id bigint, customer_id bigint, order_ts timestamp_ntz, order_status string,
        amount decimal(12,2), product_sku string, {_LOADER_COLUMNS}""",
    "security_ref": """
        ticker string, company_name string, sector string, currency string, shares_outstanding bigint,
        bid decimal(18,4), ask decimal(18,4),
        corporate_actions array<struct<ex_date date, action_type string, amount decimal(18,4)>>,
        option_chain array<struct<option_type string, strike decimal(18,4), expiry date>>""",
    "query_history": """
        query_id string, query_text string, query_hash string, query_type string, execution_status string,
        user_name string, warehouse_name string, warehouse_size string, database_name string,
        start_time timestamp_ntz, end_time timestamp_ntz, total_elapsed_time bigint, execution_time bigint,
        queued_overload_time bigint, queued_provisioning_time bigint, bytes_scanned bigint,
        bytes_spilled_local bigint, bytes_spilled_remote bigint, partitions_scanned bigint,
        partitions_total bigint""",
    "metering_history": """
        service_type string, entity_name string, start_time timestamp_ntz, end_time timestamp_ntz,
        credits_used decimal(18,6), credits_used_compute decimal(18,6),
        credits_used_cloud_services decimal(18,6), bytes_processed bigint, rows_processed bigint,
        files_processed bigint""",
    "account_log": """
        record_type string, logged_at timestamp_ntz, entity_name string,
        wh_load struct<avg_running decimal(12,4), avg_queued_load decimal(12,4), avg_blocked decimal(12,4)>,
        wh_event struct<event_name string, event_reason string, event_state string, cluster_number int,
            warehouse_size string, auto_suspend int>,
        refresh_run struct<refresh_state string, refresh_action string, refresh_trigger string,
            end_time timestamp_ntz, state_message string>,
        insight struct<query_id string, query_hash string, insight_type string, insight_topic string,
            is_opportunity boolean, total_elapsed_time bigint, message_json string,
            suggestions array<string>>,
        login_try struct<client_type string, first_factor string, error_code int, error_message string>,
        transfer struct<transfer_type string, source_cloud string, source_region string, target_cloud string,
            target_region string, bytes_transferred bigint>,
        storage_use struct<storage_bytes bigint, stage_bytes bigint, failsafe_bytes bigint>""",
    "table_catalog": """
        qualified_name string, total_rows bigint, active_bytes bigint, retained_bytes bigint,
        retention_days int, clustering_key string, deleted_at timestamp_ntz, target_lag string,
        refresh_mode string, refresh_mode_reason string, scheduling_state string, inputs array<string>""",
    "question_bank": """
        question_id bigint, topic string, age_group string, difficulty string, question_type string,
        question_text string, context_text string, hint_text string, sample_answer string,
        discussion_points string, follow_up_questions string, tag_list string, origin string, is_active int,
        is_favourite int, created_at timestamp_ntz,
        placements array<struct<session_name string, session_date date, week_number int, order_index int,
            was_used int>>""",
    "raw_payloads": """
        payload_id bigint, payload_kind string, sent_at timestamp_ntz, question_id bigint, body string""",
    "bond_ref": """
        bond_id bigint, issuer_name string, currency string, face_value decimal(18,2), coupon_pct decimal(9,4),
        payments_per_year int, issue_date date, maturity_date date,
        payments array<struct<ex_date date, pay_date date>>""",
    "raw_bond_trades": """
        trade_id bigint, account_id bigint, bond_id bigint, trade_date date, side string, quantity bigint,
        price_pct decimal(18,4), _ingested_at timestamp_ntz, _seq bigint""",
    "share_access_log": """
        access_id bigint, accessed_at timestamp_ntz, share_name string, consumer string, consumer_region string,
        objects_accessed array<string>, rows_returned bigint, bytes_scanned bigint""",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
