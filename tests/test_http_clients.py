import io
import json

from digestline.operators import inference


class _Reply(io.BytesIO):
    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False


def test_chat_and_image_clients_build_requests_and_read_replies(monkeypatch):
    seen = []

    def fake_urlopen(req, timeout):
        seen.append((req.full_url, dict(req.header_items()), json.loads(req.data.decode()), timeout))
        if "chat" in req.full_url:
            body = {"choices": [{"message": {"content": "A short summary."}}, {"message": {"content": "other"}}]}
        else:
            body = {"data": [{"url": "https://images.invalid/1.png"}, {"url": "https://images.invalid/2.png"}]}
        return _Reply(json.dumps(body).encode())

    monkeypatch.setattr(inference.urllib.request, "urlopen", fake_urlopen)
    # Made-up endpoint and key for the test.
    chat = inference.HttpChatClient("https://models.invalid/chat", {"api-key": "test-key"})
    text = inference.chat_call("m-chat", 100)(chat, "prompt text")
    image = inference.HttpImageClient("https://models.invalid/images", {"api-key": "test-key"})
    url = inference.image_call("m-image")(image, "A short summary.")
    assert (text, url) == ("A short summary.", "https://images.invalid/1.png")
    chat_req, image_req = seen
    assert chat_req[2] == {"model": "m-chat", "messages": [{"role": "system", "content": "prompt text"}], "max_tokens": 100}
    assert image_req[2] == {"model": "m-image", "prompt": "A short summary.", "size": "1024x1024", "n": 1}
    assert chat_req[1].get("Api-key") == "test-key" and chat_req[1].get("Content-type") == "application/json"
