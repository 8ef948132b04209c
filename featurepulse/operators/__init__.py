"""DataFrame -> DataFrame operators over usage events and daily metrics."""
