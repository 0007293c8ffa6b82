"""Data quality: declarative checks that run after every build, and audits for diagnosing their failures."""
