"""DataFrame -> DataFrame operators of the shipment SLA model."""
