"""An INSERT script covering every load outcome. Contact details and deliberately invalid lines are synthetic."""


def hotel(key, email="NULL", rating="4.0", city="'Balby'"):
    return (
        "INSERT INTO Hotel (hotel_id, email, rating, city, phone, state, country, postal_code) "
        f"VALUES ({key}, {email}, {rating}, {city}, '1', 's', 'c', '007');"
    )


def guest(key, first_name="'Ana'"):
    return (
        "INSERT INTO Guest (guest_id, first_name, last_name, phone, city, state, country) "
        f"VALUES ({key}, {first_name}, 'Lum', '1', 'c', 's', 'c');"
    )


def room(key, hotel_id=1, room_type="'Suite'", beds="2", price="100.005"):
    columns = "room_id, room_type, bed_count, price, hotel_id"
    return f"INSERT INTO Room ({columns}) VALUES ({key}, {room_type}, {beds}, {price}, {hotel_id});"


def day(date_str):
    return f"TO_DATE('{date_str}', 'YYYY-MM-DD')"


def booking(key, guest_id=1, paid=day("2020-02-29")):
    columns = "booking_id, total_price, payment_method, payment_date, guest_id"
    return f"INSERT INTO Booking ({columns}) VALUES ({key}, 5, 'Cash', {paid}, {guest_id});"


def line(booking_id, room_id, checkin_date="2020-03-01", duration_days="2.5"):
    return (
        "INSERT INTO BookingDetail (booking_id, room_id, duration_days, checkin_date, checkout_date, num_of_guest) "
        f"VALUES ({booking_id}, {room_id}, {duration_days}, {day(checkin_date)}, {day(checkin_date)}, 1);"
    )


def guest_service_insert(usage_date, amount="-0.125", service_id=1):
    return (
        "INSERT INTO GuestService (guest_id, service_id, booking_date, usage_date, quantity, total_amount) "
        f"VALUES (1, {service_id}, {day('1582-10-10')}, {day(usage_date)}, 1, {amount});"
    )


def job(key, title):
    return f"INSERT INTO Jobs (job_id, job_title, min_salary, max_salary) VALUES ({key}, {title}, 1, 2);"


def employee(key, email, job_id=1):
    columns = "employee_id, first_name, last_name, email, job_id, department_id"
    return f"INSERT INTO Employee ({columns}) VALUES ({key}, 'Bo', 'Lum', {email}, {job_id}, 1);"


EXPECTED_OUTCOMES = [
    ("SET DEFINE OFF;", None),
    ("", None),
    ("-- " + hotel(90), None),
    ("INSERTED INTO Jobs (job_id) VALUES (1);", None),
    (line(1, 1), "loaded"),
    (hotel(1, email="'a@inn.example'"), "loaded"),
    (hotel("1.4", email="'b@inn.example'"), "duplicate_key"),
    (hotel(2, email="'a@inn.example'"), "duplicate_unique"),
    (hotel(2), "duplicate_key"),
    (hotel(3, email="'b@inn.example'", rating="5.04"), "loaded"),
    (hotel(4, email="'A@inn.example'", rating="0.95"), "loaded"),
    (hotel(5, email="''", rating="''"), "loaded"),
    (hotel(6, email="''", rating="null", city="' '"), "loaded"),
    (hotel(7, rating="5.05"), "bad_value"),
    (hotel(7, rating="12"), "bad_value"),
    (hotel(7, rating="'4.0'"), "bad_value"),
    (hotel(7, email="12"), "bad_value"),
    (hotel(7, city="''"), "bad_value"),
    (hotel(7, city="'" + "𝒜" * 101 + "'"), "bad_value"),
    (hotel(7, city="'" + "''" * 50_000 + "'"), "bad_value"),
    (hotel(7, city="'" + "𝒜" * 99 + "'''"), "loaded"),
    (hotel("9999999999.5"), "bad_value"),
    (hotel("9" * 60), "bad_value"),
    (hotel("-9999999999.4" + "9" * 60), "loaded"),
    (hotel("0" * 50 + "8"), "loaded"),
    (hotel("NULL"), "bad_value"),
    (guest(1, "'O''Vale, (NULL); -- \\'"), "loaded"),
    (guest(2, "'NULL'"), "loaded"),
    (guest(3, "'TO_DATE(''2020-01-01'', ''YYYY-MM-DD'')'"), "loaded"),
    (guest(4, "') VALUES ('"), "loaded"),
    (guest(5, "NULL"), "bad_value"),
    (room(1, hotel_id=2), "orphan"),
    (room(1), "loaded"),
    (room(1), "duplicate_key"),
    (room(1, hotel_id=99), "orphan"),
    (room(2, hotel_id=2), "orphan"),
    (room(3, room_type="'suite'"), "bad_value"),
    (room(3, beds="99.5"), "bad_value"),
    (room(3, price="99999999.995"), "bad_value"),
    (room(3, beds="-99.4", price="-0.001"), "loaded"),
    (booking(1), "loaded"),
    (booking(2, guest_id=5), "orphan"),
    (booking(3, paid=day("2021-02-29")), "bad_value"),
    (booking(3, paid=day("0000-01-01")), "bad_value"),
    (booking(3, paid="'2021-02-01'"), "bad_value"),
    (booking(3, paid="to_date\t( '2021-02-01' ,'YYYY-MM-DD' )"), "loaded"),
    (booking(4, paid=day("2021-2-1")), "malformed"),
    (line(1, 2), "orphan"),
    (line(2, 1), "orphan"),
    (line(1, 1, "2021-01-01"), "duplicate_key"),
    (line(3, 1, "2026-01-01"), "loaded"),
    (line(3, 3, "2023-01-01"), "loaded"),
    (
        "insert into SERVICE(HOTEL_ID,service_type,service_price,service_name,service_id)values(1,'Dining',3,'Tea',1);",
        "loaded",
    ),
    (guest_service_insert("2018-11-04"), "loaded"),
    (guest_service_insert("2018-11-04", "9"), "duplicate_key"),
    (guest_service_insert("2025-12-31", "9"), "loaded"),
    (guest_service_insert("2025-12-30", service_id=2), "orphan"),
    (job(1, "'Cook'"), "loaded"),
    (job(2, "'Cook'"), "duplicate_unique"),
    (job(3, "'Cook '"), "loaded"),
    (
        " \tINSERT\tINTO  Department ( department_id , department_name , hotel_id )\tVALUES ( 1 , 'Desk' , 1 ) ; ",
        "loaded",
    ),
    (employee(1, "'e@inn.example'", job_id=2), "orphan"),
    (employee(1, "'e@inn.example'"), "loaded"),
    (employee(2, "'e@inn.example'"), "duplicate_unique"),
    ("INSERT INTO Jobs (job_id) VALUES (9);", "bad_value"),
    ("INSERT INTO Booking_Detail (booking_id) VALUES (1);", "unknown_name"),
    ("INSERT INTO 123 (values) VALUES (1);", "unknown_name"),
    ("INSERT INTO Booking (booking_id, entered_at) VALUES (1, NULL);", "unknown_name"),
    ("INSERT INTO Jobs (job_id, JOB_ID) VALUES (1, 1);", "unknown_name"),
    ("INSERT", "malformed"),
    ("insert(", "malformed"),
    ("INSERT INTOJobs (job_id) VALUES (1);", "malformed"),
    ("INSERT INTO Jobs () VALUES ();", "malformed"),
    ("INSERT INTO Jobs (job_id) VALUES (1)", "malformed"),
    ("INSERT INTO Jobs (job_id) VALUES (1); -- note", "malformed"),
    ("INSERT INTO Jobs (job_id) VALUES (1, 2);", "malformed"),
    ("INSERT INTO Jobs (job_id, job_title) VALUES (1);", "malformed"),
    ("INSERT INTO Jöbs (job_id) VALUES (1);", "malformed"),
    *(
        (job(number, "'x'"), "malformed")
        for number in ("1.", ".5", "+1", "1e3", "- 1", "NULLS", "٣")
    ),
    (job(4, "'it's'"), "malformed"),
]

EDGE_CASE_SCRIPT = [text for text, _ in EXPECTED_OUTCOMES]
