"""Expected output schema of each built-in query. Downstream consumers depend on these."""

RESULT_TYPES = {
    "allowance_band_coverage": """
        floor_edge decimal(18,2), matches int, order_count bigint, lowest decimal(18,2),
        highest decimal(18,2), amount decimal(28,2)""",
    "assign_order_numbers": "id_orden bigint, fec_orden timestamp_ntz, order_number bigint",
    "backfill_error_log": """
        job string, month_start date, error_id bigint, subject string, routine string,
        status string""",
    "berth_count_classes": "rut_socio string, berths bigint, berth_class string, status string",
    "berth_dates_parse": """
        numero_amarre bigint, assigned date, bought date, invalid_texts int, rebased date""",
    "change_feed_breaks": "seq bigint, id_empleado bigint, problem string, previous_seq bigint",
    "change_feed_file_load": """
        seq bigint, op string, ts timestamp_ntz, id_empleado bigint, old_salary decimal(18,2),
        new_salary decimal(18,2), new_name string, outcome string""",
    "commission_backfill": """
        month_start date, run_empleado string, details bigint, allowance bigint,
        commission bigint, errors bigint""",
    "commission_refresh": "run int, period string, output string, row_count bigint",
    "commission_restatement": """
        delivery int, month_start date, new_orders bigint, details bigint, errors bigint,
        known_total bigint, difference bigint""",
    "consumption_band_fit": "band int, lowest decimal(28,2), highest decimal(28,2), totals bigint",
    "credit_cap_by_statement": "sentencia int, cap decimal(28,2), capped_rows bigint",
    "credit_cap_replay": """
        customer_id bigint, credit_limit decimal(18,2), last_sentencia int, capped boolean""",
    "credit_cap_update": """
        customer_id bigint, credit_limit decimal(18,2), changed boolean, capped boolean""",
    "credit_conditional_update": """
        customer_id bigint, opening_limit decimal(18,2), credit_limit decimal(18,2),
        times_matched bigint, times_capped bigint""",
    "distinct_guests_by_month": """
        month_start date, reservations bigint, guests bigint, guests_to_date bigint""",
    "duplicate_keys": """
        table_name string, key_1 string, key_2 string, key_3 string, row_count bigint""",
    "employee_changes_apply": """
        id_empleado bigint, nombre string, sueldo_base decimal(18,2), last_seq bigint""",
    "employee_figures_in_sql": """
        run_empleado string, tenure_rate decimal(12,8), education_rate decimal(12,8),
        sales decimal(28,2), commission bigint""",
    "employee_hire_intake": """
        seq bigint, id_empleado bigint, nombre string, sueldo_base decimal(18,2),
        raised boolean, hired_at timestamp_ntz""",
    "employee_leaver_archive": """
        seq bigint, id_empleado bigint, nombre string, deleted_at timestamp_ntz""",
    "employee_update_audit": """
        seq bigint, id_empleado bigint, old_name string, old_salary decimal(18,2),
        new_salary decimal(18,2), changed_at timestamp_ntz, note string""",
    "faulty_lookup_codes": "tabla string, codigo string, uses bigint, matches bigint",
    "function_fallback_log": """
        error_id bigint, statement int, routine string, subject_id bigint, status string""",
    "guest_billing": """
        id_huesped bigint, estadia bigint, name string, agency string, lodging decimal(28,2),
        consumption decimal(28,2), tours decimal(28,2), subtotal decimal(28,2),
        consumption_discount decimal(28,2), agency_discount decimal(28,2), total decimal(28,2)""",
    "guest_billing_backfill": """
        month_start date, agency string, bills bigint, guests bigint, subtotal decimal(28,2),
        agency_discount decimal(28,2), total decimal(28,2)""",
    "guest_billing_errors": """
        error_id bigint, id_huesped bigint, estadia bigint, routine string, status string""",
    "guest_figures_in_sql": """
        id_huesped bigint, agency string, tours decimal(28,2), consumption decimal(18,2),
        consumption_discount decimal(29,0)""",
    "guest_loyalty_points": """
        id_huesped bigint, estadia bigint, name string, total decimal(28,2), points bigint""",
    "guest_points_upsert": """
        id_huesped bigint, name string, bills bigint, total decimal(28,2), points bigint""",
    "guest_repeat_charges": """
        id_huesped bigint, bills bigint, shortest_stay bigint, longest_stay bigint,
        repeated_charges decimal(28,2)""",
    "headcount_by_statement": """
        id_sentencia bigint, inserts bigint, deletes bigint, headcount bigint""",
    "late_order_adjustments": """
        run_empleado string, month_start date, late_orders bigint, closed_sales decimal(28,2),
        final_sales decimal(28,2), adjustment bigint""",
    "marina_load": "table_name string, outcome string, row_count bigint",
    "member_figures_in_sql": """
        rut_socio string, periodo string, berths bigint, consumption decimal(28,2),
        period_mean double""",
    "member_rating_moves": "periodo string, previous_rating string, rating string, members bigint",
    "member_ratings": """
        rut_socio string, periodo string, consumption decimal(28,2), rating string,
        status string""",
    "member_sharing_groups": """
        rut_socio string, group_id string, group_size bigint, group_consumption decimal(28,2)""",
    "member_summary": """
        rut_socio string, periodo string, tenure bigint, boats bigint, berths bigint,
        consumption decimal(28,2), relation string""",
    "member_summary_backfill": """
        periodo string, mean_reading double, above_mean bigint, failures bigint, stored bigint""",
    "member_summary_rerun": """
        error_id bigint, rut_socio string, periodo string, technical_error string,
        run_user string, failed_statement string, description string""",
    "missing_readings": "numero_amarre bigint, first_missing date, last_missing date, months int",
    "missing_required_values": "id_lectura bigint, column_name string",
    "month_end_close": "job string, output string, published boolean, row_count bigint",
    "odd_readings": """
        id_lectura bigint, numero_amarre bigint, periodo string, water decimal(18,2),
        power decimal(18,2), water_estimate double, power_estimate double, flag string""",
    "order_amount_quantiles": """
        month_start date, percentile int, order_count bigint, subtotal decimal(18,2)""",
    "order_append": """
        id_orden bigint, fec_orden timestamp_ntz, id_empleado bigint, subtotal decimal(18,2)""",
    "order_commission_errors": "error_id bigint, id_orden bigint, routine string, status string",
    "order_commissions": """
        mes string, anno string, id_orden bigint, fec_orden timestamp_ntz, run_empleado string,
        seller_name string, status_name string, store string, allowance bigint,
        commission bigint, total bigint""",
    "order_figures_in_sql": """
        run_empleado string, rate decimal(9,6), store string, allowances bigint""",
    "order_file_load": """
        id_orden bigint, fec_orden timestamp_ntz, id_empleado bigint, subtotal decimal(18,2),
        monto_total_boleta decimal(18,2), glosa string, fecha_carga date, outcome string""",
    "order_reconciliation": """
        month_start date, outcome string, order_count bigint, amount decimal(28,2)""",
    "order_value_ranks": "id_orden bigint, subtotal decimal(18,2), part int, part_status string",
    "orders_after_leaving": """
        id_orden bigint, id_empleado bigint, fec_orden timestamp_ntz, subtotal decimal(18,2),
        left_at timestamp_ntz""",
    "orphan_references": """
        table_name string, column_name string, missing_value string, row_count bigint""",
    "overlong_text": """
        table_name string, row_key string, column_name string, declared_width int,
        actual_length int""",
    "pay_ratings_all_employees": """
        mes string, anno string, run_empleado string, gross decimal(28,2), rating string""",
    "pay_ratings_with_sales": """
        mes string, anno string, run_empleado string, gross decimal(28,2), rating string""",
    "payroll_after_changes": """
        id_empleado bigint, sueldo_base decimal(18,2), sales decimal(28,2),
        tenure_allowance bigint, education_allowance bigint, commission bigint,
        gross decimal(28,2)""",
    "payroll_all_employees": """
        mes string, anno string, run_empleado string, name string, sueldo_base decimal(18,2),
        meal bigint, transport bigint, tenure_allowance bigint, education_allowance bigint,
        commission bigint, gross decimal(28,2)""",
    "payroll_all_employees_errors": """
        error_id bigint, run_empleado string, routine string, status string, note string""",
    "payroll_back_pay": """
        month_start date, id_empleado bigint, reason string, paid_gross decimal(28,2),
        due_gross decimal(28,2), adjustment decimal(28,2), balance decimal(28,2)""",
    "payroll_backfill": """
        month_start date, run_empleado string, sales decimal(28,2), tenure_allowance bigint,
        commission bigint, gross decimal(28,2)""",
    "payroll_cost_by_store": """
        scope string, id_tienda string, id_status string, employees bigint,
        without_gross bigint, commission bigint, gross decimal(28,2)""",
    "payroll_sorted_export": """
        line_number bigint, run_empleado string, name string, gross decimal(28,2)""",
    "payroll_version_diff": """
        run_empleado string, reason string, old_gross decimal(28,2), new_gross decimal(28,2),
        difference decimal(28,2)""",
    "payroll_with_sales": """
        mes string, anno string, run_empleado string, name string, sueldo_base decimal(18,2),
        meal bigint, transport bigint, tenure_allowance bigint, education_allowance bigint,
        commission bigint, gross decimal(28,2)""",
    "payroll_with_sales_errors": """
        error_id bigint, run_empleado string, routine string, status string""",
    "reading_corrections_upsert": """
        numero_amarre bigint, rut_socio string, periodo string, id_lectura bigint,
        consumo_agua decimal(18,2), consumo_luz decimal(18,2), versions bigint,
        correction decimal(28,2)""",
    "reading_estimates": """
        id_lectura bigint, numero_amarre bigint, actual decimal(28,2), estimate double""",
    "reading_insert_new": "id_lectura bigint, outcome string, kept_id bigint",
    "reservation_billing_audit": """
        id_reserva bigint, month_start date, outcome string, lodging decimal(28,2)""",
    "room_nights": "night date, room_code string, rooms bigint, revenue decimal(28,2)",
    "salary_history": """
        id_empleado bigint, version_number int, sueldo_base decimal(18,2),
        valid_from timestamp_ntz, valid_to timestamp_ntz""",
    "salary_update_where": """
        id_empleado bigint, old_salary decimal(18,2), new_salary decimal(18,2), matched boolean""",
    "sales_total_by_load": "fecha_carga date, inserted bigint, grand_total decimal(28,2)",
    "seller_commission_totals": """
        run_empleado string, details bigint, total bigint, known_total bigint""",
    "seller_monthly_sales": """
        run_empleado string, period string, receipts bigint, sales decimal(28,2),
        commission bigint""",
    "seller_sales_forecast": "id_empleado bigint, actual decimal(28,2), forecast double",
    "seller_totals_increment": """
        run_empleado string, opening_total bigint, details_added bigint, total bigint""",
    "staff_direct_insert": """
        id_empleado bigint, nombre string, sueldo_base decimal(18,2), statement int,
        headcount bigint, hires_logged bigint""",
    "staff_merges_by_delivery": """
        delivery int, headcount bigint, hires bigint, updates bigint, departures bigint""",
    "staff_net_changes": """
        id_empleado bigint, op string, old_name string, new_name string,
        old_salary decimal(18,2), new_salary decimal(18,2)""",
    "staff_statement_audit": """
        id_empleado bigint, present boolean, nombre string, sueldo_base decimal(18,2),
        old_salary decimal(18,2), new_salary decimal(18,2), updates_logged bigint,
        deletions_logged bigint""",
    "stream_credit_cap": "customer_id bigint, credit_limit decimal(18,2), times_capped bigint",
    "stream_employee_audit": """
        audit_table string, seq bigint, ts timestamp_ntz, id_empleado bigint, nombre string,
        old_salary decimal(18,2), new_salary decimal(18,2), note string""",
    "stream_employee_table": """
        id_empleado bigint, nombre string, sueldo_base decimal(18,2), last_seq bigint""",
    "stream_headcount": "headcount bigint, inserts bigint, deletes bigint",
    "stream_loyalty_points": "id_huesped bigint, bills bigint, points bigint",
    "stream_member_consumption": """
        rut_socio string, periodo string, readings bigint, refused bigint,
        consumption decimal(28,2), rating string""",
    "stream_member_summaries": """
        rut_socio string, periodo string, consumption decimal(28,2), rating string,
        repeats bigint""",
    "stream_order_commissions": """
        mes string, anno string, id_orden bigint, run_empleado string, store string,
        allowance bigint, commission bigint, total bigint""",
    "stream_order_errors": """
        error_id bigint, month_start date, id_orden bigint, routine string, status string""",
    "stream_pay_ratings": """
        mes string, anno string, run_empleado string, gross decimal(28,2), rating string""",
    "stream_salary_bill": "salaried bigint, total decimal(28,2)",
    "stream_sales_total": "scope string, sale_day date, order_count bigint, total decimal(28,2)",
    "stream_seller_totals": """
        month_start date, run_empleado string, details bigint, total bigint, known_total bigint""",
    "strict_function_calls": """
        routine string, subject_id bigint, outcome string, value decimal(36,8)""",
    "strict_store_lookup": """
        id_orden bigint, store string, failed_lookup string, status string, published boolean""",
    "team_view_insert": "target string, row_id bigint, name string, id_equipo bigint",
    "top_sellers_by_store": """
        id_tienda string, place int, run_empleado string, known_total bigint, store_total bigint""",
    "tour_revenue_by_agency": """
        agency string, id_tour string, bookings bigint, guests bigint, people bigint,
        revenue decimal(28,2)""",
    "unpaid_employee_delete": """
        id_empleado bigint, nombre string, sueldo_base decimal(18,2), outcome string,
        headcount bigint""",
    "unread_berth_estimates": "numero_amarre bigint, rut_socio string, estimate double",
    "zone_consumption": """
        letra_zona string, periodo string, readings bigint, water decimal(28,2),
        power decimal(28,2), mean_reading double, above_period_mean bigint""",
}


def assert_declared_types(query, df):
    assert ", ".join(map(" ".join, df.dtypes)) == " ".join(
        RESULT_TYPES[query.__name__].split()
    )
