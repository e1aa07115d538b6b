from lineqa.plans import images


def test_class_index_does_not_depend_on_the_classes_present(spark, sf0001, monkeypatch):
    whole = images._decodable_labelled
    monkeypatch.setattr(images, "_decodable_labelled", lambda *args: whole(*args).where("label = 'ok'"))
    assert {x.label_index for x in images.labelled_image_scan(spark, sf0001).collect()} == {1}
