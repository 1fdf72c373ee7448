"""The warehouse jobs: bookings, members, activity facts, KPIs, reports and the refresh."""
