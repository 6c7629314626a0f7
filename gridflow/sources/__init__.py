"""Where landings and travellers come from and go to: tables, file streams, Kafka, JDBC."""
