"""Account jobs: signups, logins and similar username detection."""
