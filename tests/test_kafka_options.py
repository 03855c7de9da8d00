"""What goes to Kafka's reader and writer, told by stand-ins; no broker is needed."""

from types import SimpleNamespace
from ordertide.streaming.publish import publish_to_kafka


class Recorder:
    """Stands in for a reader or writer and notes its format and options."""

    def __init__(self, loaded=None):
        self.loaded, self.options, self.kind, self.saved = loaded, {}, None, False

    def format(self, kind):
        self.kind = kind
        return self

    def option(self, name, value):
        self.options[name] = value
        return self

    def load(self):
        return self.loaded

    def save(self):
        self.saved = True


def test_publishing_waits_for_all_replicas_and_retries():
    writer = Recorder()
    publish_to_kafka(SimpleNamespace(write=writer), "broker:9092", "orders.v1")
    assert (writer.kind, writer.saved) == ("kafka", True)
    assert writer.options == {"kafka.bootstrap.servers": "broker:9092", "kafka.acks": "all", "kafka.linger.ms": "50", "kafka.retries": "10", "topic": "orders.v1"}
