"""DuckDB reference SQL for the hotel queries."""

from monthfold.plans.sql import (
    band_matches_sql,
    code_matches_sql,
    match_status,
    single_match_sql,
    rounded_product_sql,
    strict_sum,
)

_AGENCY = code_matches_sql("agencia", "h.id_agencia")
_BAND = band_matches_sql("tramos_consumos", "consumption")
_AGENCY_RATE = "CASE agency WHEN 'VIAJES ALBERTI' THEN 0.1 WHEN 'VIAJES ENIGMA' THEN 0.2 ELSE 0 END"
_BOOKINGS = "(SELECT id_huesped, unnest(tours) AS booking FROM huesped)"

GUESTS = f"""(
SELECT *, {rounded_product_sql("consumption", single_match_sql("coalesce(tasa, 0)", _BAND))} AS consumption_discount
FROM (
    SELECT id_huesped, concat(nom_huesped, ' ', appat_huesped, ' ', apmat_huesped) AS name,
           {single_match_sql("nombre", _AGENCY, "'NO POSEE AGENCIA'")} AS agency,
           {match_status(_AGENCY)} AS agency_status,
           coalesce(CASE WHEN len(consumos) = 1 THEN consumos[1] END, 0) AS consumption,
           CASE WHEN len(consumos) = 1 THEN 'OK' WHEN len(consumos) > 1 THEN 'TOO_MANY_ROWS'
                ELSE 'NO_DATA_FOUND' END AS consumption_status,
           (SELECT coalesce(sum(valor * booking.num_personas), 0)
            FROM {_BOOKINGS} b JOIN catalogo ON tabla = 'tour' AND codigo = booking.id_tour
            WHERE b.id_huesped = h.id_huesped) AS tours
    FROM huesped h))"""

BILLS_IN_DOLLARS = f"""(
SELECT *, lodging + tours + consumption AS subtotal,
       {rounded_product_sql("subtotal", _AGENCY_RATE)} AS agency_discount,
       subtotal - consumption_discount - agency_discount AS total
FROM (
    SELECT date_trunc('month', ingreso + estadia::INT)::DATE AS month_start, id_huesped, estadia,
           sum((valor + valor_minibar) * estadia) AS lodging
    FROM (SELECT *, unnest(habitaciones) AS room FROM reserva)
    JOIN catalogo ON tabla = 'habitacion' AND codigo = room
    GROUP BY ALL)
JOIN {GUESTS} USING (id_huesped)
WHERE month_start IS NOT NULL)"""

_BILLS = f"""(
SELECT month_start, id_huesped, estadia, name, agency,
       (lodging * 840)::DECIMAL(28,2) AS lodging,
       (consumption * 840)::DECIMAL(28,2) AS consumption,
       (tours * 840)::DECIMAL(28,2) AS tours, (subtotal * 840)::DECIMAL(28,2) AS subtotal,
       (consumption_discount * 840)::DECIMAL(28,2) AS consumption_discount,
       (agency_discount * 840)::DECIMAL(28,2) AS agency_discount,
       (total * 840)::DECIMAL(28,2) AS total
FROM {BILLS_IN_DOLLARS})"""

GUEST_BILLING = (
    f"SELECT * EXCLUDE (month_start) FROM {_BILLS} WHERE month_start = '2023-08-01'"
)

GUEST_LOYALTY_POINTS = f"""
SELECT id_huesped, estadia, name, total, {rounded_product_sql("total", "0.0015")}::BIGINT AS points
FROM ({GUEST_BILLING})"""

GUEST_POINTS_UPSERT = f"""
SELECT id_huesped, name, count(*) AS bills, ({strict_sum("total")})::DECIMAL(28,2) AS total,
       ({strict_sum("points")})::BIGINT AS points
FROM ({GUEST_LOYALTY_POINTS}) GROUP BY ALL"""

MONTHLY_BILLING_ERRORS = f"""
FROM (SELECT month_start, id_huesped, estadia, unnest(['FN_AGENCIA', 'FN_CONSUMOS']) AS routine,
             unnest([agency_status, consumption_status]) AS status
      FROM {BILLS_IN_DOLLARS})
WHERE status <> 'OK'"""

UNNUMBERED_BILLING_ERRORS = f"""
SELECT * EXCLUDE (month_start) FROM ({MONTHLY_BILLING_ERRORS}) WHERE month_start = '2023-08-01'"""

RESERVATION_BILLING_AUDIT = """
WITH entries AS (
    SELECT id_reserva, count(codigo) AS matches, sum(valor + valor_minibar) AS price
    FROM (SELECT id_reserva, unnest(habitaciones) AS room, generate_subscripts(habitaciones, 1) AS n
          FROM reserva)
    LEFT JOIN catalogo ON tabla = 'habitacion' AND codigo = room GROUP BY id_reserva, n),
rooms AS (
    SELECT id_reserva, sum(matches) AS matches, bool_or(matches <> 1 OR price IS NULL) AS faulty,
           sum(price) AS price
    FROM entries GROUP BY id_reserva)
SELECT id_reserva,
       CASE WHEN estadia BETWEEN DATE '0001-01-01' - ingreso AND DATE '9999-12-31' - ingreso
            THEN date_trunc('month', ingreso + estadia::INT)::DATE END AS month_start,
       CASE WHEN month_start IS NULL THEN 'NO_CHECKOUT'
            WHEN h.id_huesped IS NULL THEN 'UNKNOWN_GUEST'
            WHEN coalesce(matches, 0) = 0 THEN 'NO_ROOM'
            WHEN faulty THEN 'MISPRICED' ELSE 'OK' END AS outcome,
       CASE WHEN outcome IN ('OK', 'MISPRICED') THEN (price * estadia * 840)::DECIMAL(28,2)
       END AS lodging
FROM reserva LEFT JOIN rooms USING (id_reserva) LEFT JOIN huesped h USING (id_huesped)"""

GUEST_BILLING_BACKFILL = f"""
SELECT month_start, agency, count(*) AS bills, count(DISTINCT id_huesped) AS guests,
       coalesce(sum(subtotal), 0)::DECIMAL(28,2) AS subtotal,
       coalesce(sum(agency_discount), 0)::DECIMAL(28,2) AS agency_discount,
       coalesce(sum(total), 0)::DECIMAL(28,2) AS total
FROM {_BILLS} GROUP BY ALL"""

GUEST_REPEAT_CHARGES = f"""
SELECT id_huesped, count(*) AS bills, min(estadia) AS shortest_stay, max(estadia) AS longest_stay,
       (sum(tours + consumption) - min(tours + consumption))::DECIMAL(28,2) AS repeated_charges
FROM ({GUEST_BILLING}) GROUP BY ALL HAVING count(*) > 1"""

ROOM_NIGHTS = f"""
SELECT *, (rooms * (SELECT sum(valor + valor_minibar) {code_matches_sql("habitacion", "room_code")})
          )::DECIMAL(28,2) AS revenue
FROM (
    SELECT ingreso + later::INT AS night, room_code, count(*) AS rooms
    FROM (FROM reserva WHERE ingreso IS NOT NULL AND estadia BETWEEN 1 AND 366),
         unnest(habitaciones) r(room_code), unnest(range(estadia)) n(later)
    WHERE room_code IN (SELECT codigo FROM catalogo WHERE tabla = 'habitacion')
    GROUP BY ALL)"""

TOUR_REVENUE_BY_AGENCY = f"""
SELECT agency, id_tour, count(*) AS bookings, count(DISTINCT id_huesped) AS guests,
       coalesce(sum(people), 0)::BIGINT AS people,
       coalesce(sum(charge), 0)::DECIMAL(28,2) AS revenue
FROM (
    SELECT id_huesped, agency, booking.id_tour, booking.num_personas AS people,
           (SELECT sum(valor * booking.num_personas)
            {code_matches_sql("tour", "booking.id_tour")}) AS charge
    FROM {_BOOKINGS} JOIN {GUESTS} USING (id_huesped)
    WHERE EXISTS (SELECT 1 {code_matches_sql("tour", "booking.id_tour")}))
GROUP BY ALL"""
